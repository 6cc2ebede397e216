"""Star views, companies, baskets, teams and changed loans on small rows made up for the tests."""

from __future__ import annotations

import os
import shutil
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from compare import sorted_rows
from tallyframe.functions.text import name_key
from tallyframe.operators import baskets, companies, loans, teams
from tallyframe.operators import lines as line_ops
from tallyframe.plans import lines as line_plans
from tallyframe.plans import loans as loan_plans
from tallyframe.plans import sales as sales_plans
from tallyframe.plans import warehouse as warehouse_plans
from tallyframe.sources.tables import SCHEMAS, Tables

NOON = datetime(2024, 5, 1, 12)


def line(line_id: int, order_id: int, product_id: int, price: str = "10", quantity: int = 1) -> tuple:
    return line_id, order_id, product_id, Decimal(price), quantity, None, None, NOON


def header(order_id: int, employee_id: int | None, customer_id: int | None = 1, day: datetime | None = datetime(2024, 5, 1)) -> tuple:
    return order_id, customer_id, employee_id, 1, day, day, None, Decimal(1), "Oslo", "Norway", True, None


def test_views_follow_their_sources(spark, tiny, scratch):
    """Rows added after the views were defined show in all of them."""
    folder = f"{scratch}/shop"
    os.makedirs(folder)
    for name in SCHEMAS:
        os.makedirs(f"{folder}/{name}.parquet")
        shutil.copy(f"{tiny}/{name}.parquet", f"{folder}/{name}.parquet/part-0.parquet")
    before = warehouse_plans.order_warehouse_views(spark, folder, "views_test", location=f"{scratch}/db")
    orders = before.agg(F.sum("order_count")).first()[0]
    views = ["dim_shipper", "dim_customer", "dim_employee", "dim_date", "fact_orders"]
    counts = {v: spark.table(f"views_test.{v}").count() for v in views}
    assert {r["month_name"] for r in before.where("month = 8").collect()} == {"agosto"}
    assert "miércoles" in {r["day_name"] for r in before.collect()}
    new = {
        "shippers": [(900, "New", None)], "customers": [(90_000, "New", None, None, None, None, "1", NOON)],
        "employees": [(900, "A", "B", "t", None, date(2020, 1, 1), None, "NO", None)], "employee_territories": [(900, 9_000)],
        "territories": [(9_000, "T", 900)], "regions": [(900, "Far")],
        "order_headers": [header(9_000_000, 900, 90_000, datetime(2031, 1, 1))], "order_lines": [line(9_000_000, 9_000_000, 1)],
    }
    for name, rows in new.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.mode("append").parquet(f"{folder}/{name}.parquet")
    assert {v: spark.table(f"views_test.{v}").count() - n for v, n in counts.items()} == dict.fromkeys(views, 1)
    assert sorted_rows(spark.table("views_test.fact_orders")) == sorted_rows(warehouse_plans.fact_orders(spark, folder))
    again = warehouse_plans.order_warehouse_views(spark, folder, "views_test", months=[f"m'{k}" for k in range(1, 13)], location=f"{scratch}/db")
    assert again.agg(F.sum("order_count")).first()[0] == orders + 1
    assert {r["month_name"] for r in again.where("month = 8").collect()} == {"m'8"}
    with pytest.raises(ValueError, match="12 names"):
        warehouse_plans.order_warehouse_views(spark, folder, "views_test", months=["one"], location=f"{scratch}/db")


def test_pairs_of_wide_and_narrow_baskets(spark):
    orders = {1: range(30), 2: [3, 4], 3: [4, 3, 3], 4: [7], 5: [29, 0, 7]}
    lines = [line(100 * o + k, o, p) for o, products in orders.items() for k, p in enumerate(products)]
    stored = baskets.order_baskets(spark.createDataFrame(lines + lines[:9], SCHEMAS["order_lines"]))
    single = Counter(p for products in orders.values() for p in set(products))
    both = Counter(pair for products in orders.values() for pair in combinations(sorted(set(products)), 2))
    expected = {pair: (n, single[pair[0]], single[pair[1]], n * 5 / (single[pair[0]] * single[pair[1]])) for pair, n in both.items()}
    for wide in (2, 100):
        found = {(r[0], r[1]): tuple(r[2:]) for r in baskets.products_bought_together(stored, wide).collect()}
        assert found == expected


def test_teams_reach_through_all_levels_and_loops(spark, scratch):
    """A chain of twelve, a loop of three with one below it, a person who reports to no known one, and one to themselves."""
    boss = {k: k - 1 for k in range(2, 13)} | {1: None, 20: 22, 21: 20, 22: 21, 23: 21, 30: 99, 31: 31}
    people = [(k, "A", "B", "t", None, date(2020, 1, 1), None, "NO", b) for k, b in boss.items()]
    team = teams.team_members(spark.createDataFrame(people, SCHEMAS["employees"]), scratch)
    members = defaultdict(set)
    for person in boss:
        seen, at = {person}, person
        while boss.get(at) in boss and boss[at] != at:
            at = boss[at]
            members[at].add(person)
            if at in seen:
                break
            seen.add(at)
    expected = {(m, e) for m, own in members.items() for e in own | {m}}
    assert {tuple(r) for r in team.collect()} == expected
    headers = spark.createDataFrame([header(1, 1), header(2, 12), header(3, 12), header(4, 23), header(5, None), header(6, 30)], SCHEMAS["order_headers"])
    lines = spark.createDataFrame([line(k, k, 1, f"{k}.005") for k in range(1, 7)] + [line(7, 2, 1)], SCHEMAS["order_lines"])
    sales = {r["manager_id"]: tuple(r[1:]) for r in teams.manager_team_sales(lines, headers, team).collect()}
    assert sales[1] == (2024, 12, 3, Decimal("1.01"), Decimal("16.02"))
    assert sales[11] == (2024, 2, 2, None, Decimal("15.01"))
    assert sales[20] == sales[22] == (2024, 4, 1, None, Decimal("4.01"))
    assert set(sales) == {*range(1, 12), 20, 21, 22}


def test_companies_merge_and_keep_every_row(spark, odd, scratch):
    t = Tables(spark, odd)
    found = {r["master_id"]: r for r in sales_plans.customer_master(spark, odd, scratch).collect()}
    keyed = t.customers.withColumn("key", name_key(F.col("company_name"))).collect()
    groups, master = defaultdict(list), {}
    for c in keyed:
        groups[c["key"]].append(c)
    orders = Counter(r["customer_id"] for r in t.order_headers.collect())
    lent = Counter(c for _, c in {(r["loan_id"], r["customer_id"]) for r in t.loans.collect()})
    for own in groups.values():
        own.sort(key=lambda c: (c["created_at"], c["customer_id"]))
        first = min(own, key=lambda c: c["customer_id"])
        master |= {c["customer_id"]: first["customer_id"] for c in own}
        row = found.pop(first["customer_id"])
        assert row["company_name"] == first["company_name"]
        for column in ("contact_name", "city", "country"):
            assert row[column] == next((c[column] for c in reversed(own) if c[column] is not None), None)
        assert (row["registrations"], row["first_created_at"]) == (len(own), own[0]["created_at"])
        assert row["order_count"] == sum(orders[c["customer_id"]] for c in own)
        assert row["loan_count"] == sum(lent[c["customer_id"]] for c in own)
    assert not found
    for name, key in (("order_headers", "order_id"), ("loans", "loan_id")):
        written = Counter((r[key], r["customer_id"]) for r in spark.read.parquet(f"{scratch}/{name}").collect())
        assert written == Counter((r[key], master.get(r["customer_id"], r["customer_id"])) for r in getattr(t, name).collect())


def test_names_decide_which_customers_are_one_company(spark):
    rows = [(3, "Ünal  AG", None), (5, " ünal ag", None), (7, "Unal AG", None), (8, None, None), (9, None, None)]
    found = companies.master_ids(spark.createDataFrame(rows, "customer_id bigint, company_name string, city string"))
    assert {r["customer_id"]: r["master_id"] for r in found.collect()} == {3: 3, 5: 3, 7: 7, 8: 8, 9: 9}


def test_orders_meet_the_version_valid_on_their_day(spark):
    def customer(key: int, name: str, city: str | None, day: int) -> tuple:
        return key, name, "Ann", None, city, "NO", "1", datetime(2024, 1, day)

    customers = spark.createDataFrame([
        customer(1, "A b", "Oslo", 5), customer(2, "a  B", "Oslo", 10), customer(3, "A B", None, 15), customer(4, "A B", "Bergen", 20),
        customer(5, "A B", "Tromsø", 20), customer(6, "Other", "Oslo", 7),
    ], SCHEMAS["customers"])
    days = {1: (1, 1), 2: (2, 5), 3: (3, 14), 4: (1, 15), 5: (4, 19), 6: (5, 20), 7: (5, None), 8: (None, 20), 9: (99, 20)}
    headers = spark.createDataFrame(
        [header(o, 1, c, d and datetime(2024, 1, d)) for o, (c, d) in days.items()], SCHEMAS["order_headers"]
    )
    masters = companies.master_ids(customers)
    versions = companies.company_versions(customers, masters)
    orders = companies.with_versions(headers, masters, versions)
    assert {r["order_id"]: (r["master_id"], r["version"]) for r in orders.collect()} == {
        1: (1, 1), 2: (1, 1), 3: (1, 1), 4: (1, 2), 5: (1, 2), 6: (1, 3), 7: (1, None), 8: (None, None), 9: (None, None)
    }
    found = sorted(tuple(r) for r in companies.customer_history(versions, orders).select("master_id", "version", "city", "order_count").collect())
    assert found == [(1, 1, "Oslo", 3), (1, 2, None, 2), (1, 3, "Tromsø", 1), (6, 1, "Oslo", 0)]


def test_values_at_the_loans_own_rate_and_at_none(spark):
    asked = spark.createDataFrame([(1, 1, Decimal(1400), 15.0, 12, date(2023, 1, 31), None, NOON)], SCHEMAS["loans"])
    schedule = loans.amortization_schedule(asked)
    free, own = loans.loan_portfolio_value(schedule, date(2023, 1, 1), [0, 15]).collect()
    assert free["present_value"] == pytest.approx(float(free["payments_due"])) == pytest.approx(12 * 126.36)
    assert free["mean_days"] == pytest.approx(195)
    assert own["present_value"] == pytest.approx(1400, abs=0.05)
    assert [tuple(r) for r in loans.loan_portfolio_value(schedule, date(2030, 1, 1), [5]).collect()] == [(5.0, 0, None, None, None)]


def test_a_longer_term_changes_the_schedule(spark):
    start, at = date(2023, 1, 15), datetime(2023, 1, 1)
    asked = [(1, 1, Decimal(1400), 15.0, 12, start, None, at)] * 2 + [(2, 1, Decimal(0), 15.0, 12, start, None, at)]
    again = [
        (10, 1, Decimal(1400), 15.0, 24, start, datetime(2023, 3, 1)),
        (9, 1, Decimal(1400), 15.0, 0, start, datetime(2023, 2, 1)),  # can't be scheduled
        (8, 1, Decimal(1400), 15.0, 12, date(2023, 2, 1), datetime(2023, 1, 2)),  # same terms
        (11, 2, Decimal(100), 0.0, 1, start, at), (12, 3, Decimal(100), 0.0, 1, start, at),
    ]
    found = loans.loan_schedule_changes(
        spark.createDataFrame(asked, SCHEMAS["loans"]), spark.createDataFrame(again + again[:1], SCHEMAS["loan_resubmissions"])
    ).collect()
    money = [Decimal(x) for x in ("126.36", "67.88", "-58.48", "116.34", "229.15", "112.81")]
    assert [tuple(r) for r in found] == [(1, 10, datetime(2023, 3, 1), *money, date(2023, 12, 28), date(2024, 12, 5))]


def test_rates_near_zero_and_without_end(spark):
    start, at = date(2023, 1, 15), datetime(2023, 1, 1)
    rows = [(1, 1, Decimal(1200), 1e-14, 12, start, None, at), (2, 1, Decimal(1200), float("inf"), 12, start, None, at),
            (3, 1, Decimal(1_000_000), 0.00002, 12, start, None, at)]
    asked = spark.createDataFrame(rows, SCHEMAS["loans"])
    assert {r["loan_id"]: r["payment"] for r in loans.loan_payments(asked).where("loan_id < 3").collect()} == {1: Decimal("100.0000")}
    assert [(r["loan_id"], r["reason"]) for r in loans.loan_quarantine(asked).collect()] == [(2, "bad_rate")]
    implied = loans.implied_annual_rate(asked).where("loan_id = 3").first()
    assert implied["implied_rate_pct"] == pytest.approx(0.0000148, abs=5e-8)


def test_a_file_replaced_in_place_is_new_input(spark, tiny, odd, scratch):
    """Both jobs write each input once, and must not take the new rows for the old ones."""
    for source in (tiny, odd):
        for name in ("order_lines", "loans"):
            shutil.copyfile(f"{source}/{name}.parquet", f"{scratch}/{name}.parquet")
        t = Tables(spark, scratch)
        for _ in range(2):
            found = line_plans.order_lines_ingest(spark, scratch, f"{scratch}/lines")
            assert sorted_rows(found) == sorted_rows(line_ops.clean_lines(t.order_lines))
            sent = loan_plans.loan_statement_run(spark, scratch, output=f"{scratch}/statements")
            assert sorted_rows(sent) == sorted_rows(loan_plans.statement_outbox(spark, scratch))
