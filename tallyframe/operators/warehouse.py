"""Order star schema: shipper, customer, employee and date dimensions and the order fact.

The fact's grain is (customer, employee, shipper, order date, freight): orders
that share all five merge into one fact row, and their shared freight is added
once. ``fact_orders_by_order`` and ``fact_merge_gaps`` expose what that hides.

Plan shape: lines are summed per order before meeting the headers (map-side
partial aggregation), so the join is one-to-one on order id and the blanket
order that carries a tenth of all lines never sits whole in one task. The
dimensions are small reference tables, or distinct values of the headers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.calendar import day_name, month_name, whole_days
from tallyframe.functions.money import cents, line_gross, line_subtotal
from tallyframe.operators.joins import join_lookup

FACT_KEYS = ["customer_id", "employee_id", "shipper_id", "date_id", "freight"]


def dim_shipper(shippers: DataFrame) -> DataFrame:
    return shippers.select("shipper_id", F.col("company_name").alias("shipper_name"))


def dim_customer(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "company_name", "contact_name", "city", "country")


def employee_regions(employee_territories: DataFrame, territories: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct (employee, region name) pairs through the territory bridge."""
    return (
        employee_territories.select("employee_id", "territory_id")
        .join(territories.select("territory_id", "region_id"), "territory_id")
        .join(regions.select("region_id", F.col("region_description").alias("region")), "region_id")
        .select("employee_id", "region")
        .distinct()
    )


def dim_employee(employees: DataFrame, regions_of_employees: DataFrame) -> DataFrame:
    """Employees with their region; one row per region, employees without one absent."""
    return employees.join(regions_of_employees, "employee_id").select(
        "employee_id", "first_name", "last_name", "birth_date", "city", "country", "region"
    )


def dim_date(headers: DataFrame) -> DataFrame:
    """Calendar attributes of each distinct order timestamp (NULL kept as one all-NULL row).

    Timestamps are made distinct before formatting, so names are computed once
    per date rather than once per order.
    """
    dates = headers.select(F.col("order_date").alias("date_id")).distinct()
    d = F.col("date_id")
    return dates.select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        month_name(d).alias("month_name"),
        day_name(d).alias("day_name"),
    )


def order_line_totals(lines: DataFrame) -> DataFrame:
    """Per order: line rows and exact sums of gross, discount and subtotal (NULL terms skipped)."""
    price, qty, disc = F.col("unit_price"), F.col("quantity"), F.col("discount")
    gross = line_gross(price, qty)
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(gross).alias("_gross"),
        F.sum(gross * disc).alias("_discount"),
        F.sum(line_subtotal(price, qty, disc)).alias("_subtotal"),
    )


def _orders_with_totals(headers: DataFrame, lines: DataFrame) -> DataFrame:
    header_cols = headers.select(
        "order_id", "customer_id", "employee_id", "shipper_id",
        F.col("order_date").alias("date_id"), "freight",
    )
    return order_line_totals(lines).join(header_cols, "order_id")


def _amounts(gross: F.Column, discount: F.Column, subtotal: F.Column) -> list[F.Column]:
    sub = cents(subtotal, 38)
    return [
        cents(gross, 38).alias("gross_amount"),
        cents(discount, 38).alias("discount_amount"),
        sub.alias("subtotal"),
        F.col("freight"),
        (sub + F.col("freight")).cast("decimal(38,4)").alias("total"),
    ]


def fact_orders(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """The order fact at its five-key grain; orders without lines drop out."""
    grouped = _orders_with_totals(headers, lines).groupBy(*FACT_KEYS).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("line_count").alias("line_count"),
        F.sum("_gross").alias("_gross"),
        F.sum("_discount").alias("_discount"),
        F.sum("_subtotal").alias("_subtotal"),
    )
    return grouped.select(
        "customer_id", "employee_id", "shipper_id", "date_id", "order_count", "line_count",
        *_amounts(F.col("_gross"), F.col("_discount"), F.col("_subtotal")),
    )


def fact_orders_by_order(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """The order fact at the grain of one order, freight counted once per order."""
    return _orders_with_totals(headers, lines).select(
        "order_id", "customer_id", "employee_id", "shipper_id", "date_id", "line_count",
        *_amounts(F.col("_gross"), F.col("_discount"), F.col("_subtotal")),
    )


def order_detail(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line row with its order header's keys: the one-to-many header-to-line join.

    A row-level join, so an order with very many lines is a hot key;
    ``join_lookup`` spreads its lines over many tasks. Jobs that only need
    per-order sums use ``order_line_totals`` first instead.
    """
    header_cols = headers.select(
        "order_id", "customer_id", "employee_id", "shipper_id", "order_date", "freight"
    )
    rows = lines.select("order_id", "line_id", "product_id", "unit_price", "quantity", "discount", "modified_at")
    return join_lookup(rows, header_cols, "order_id").select(
        "order_id", "customer_id", "employee_id", "shipper_id", "order_date", "freight",
        "line_id", "product_id", "unit_price", "quantity", "discount", "modified_at",
    )


def fact_merge_gaps(fact: DataFrame) -> DataFrame:
    """Fact rows merging several orders, with the freight the merge leaves out."""
    all_orders = (F.col("freight") * F.col("order_count")).cast("decimal(38,4)")
    return fact.where(F.col("order_count") > 1).select(
        *FACT_KEYS,
        "order_count",
        all_orders.alias("freight_all_orders"),
        (all_orders - F.col("freight")).cast("decimal(38,4)").alias("understated"),
    )


def employee_region_conflicts(regions_of_employees: DataFrame) -> DataFrame:
    """Employees in two or more regions, with the sorted region names."""
    grouped = regions_of_employees.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("region_count"),
        F.sort_array(F.collect_set("region")).alias("regions"),
    )
    return grouped.where(F.col("region_count") >= 2)


def employees_without_region(
    employees: DataFrame,
    employee_territories: DataFrame,
    regions_of_employees: DataFrame,
    headers: DataFrame,
) -> DataFrame:
    """Employees missing from the employee dimension, why, and how many orders they took."""
    missing = employees.join(regions_of_employees.select("employee_id"), "employee_id", "left_anti")
    bridged = employee_territories.select("employee_id").distinct().withColumn("_bridged", F.lit(True))
    orders = headers.groupBy("employee_id").agg(F.count(F.lit(1)).alias("order_count"))
    return (
        missing.join(bridged, "employee_id", "left")
        .join(orders, "employee_id", "left")
        .select(
            "employee_id",
            "first_name",
            "last_name",
            F.when(F.col("_bridged").isNull(), F.lit("no_territory")).otherwise(F.lit("no_region")).alias("reason"),
            F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
        )
    )


def warehouse_star_report(
    fact: DataFrame,
    customers_dim: DataFrame,
    employees_dim: DataFrame,
    shippers_dim: DataFrame,
    dates_dim: DataFrame,
) -> DataFrame:
    """Sales per year, employee region and shipping company through the star joins.

    The customer dimension only decides whether a row survives, so it is a
    semi-join. What survives is summed per (employee, shipper, date) before the
    other joins, so their few keys meet a bounded number of rows.
    """

    def rolled(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("order_count", "line_count", "subtotal", "total")])

    keys = ["employee_id", "shipper_id", "date_id"]
    known = rolled(fact, "customer_id", *keys).join(customers_dim.select("customer_id"), "customer_id", "left_semi")
    joined = (
        rolled(known, *keys)
        .join(employees_dim.select("employee_id", "region"), "employee_id")
        .join(shippers_dim.select("shipper_id", "shipper_name"), "shipper_id")
        .join(dates_dim.select("date_id", "year"), "date_id")
    )
    return joined.groupBy("year", "region", "shipper_name").agg(
        F.sum("order_count").cast("bigint").alias("order_count"),
        F.sum("line_count").cast("bigint").alias("line_count"),
        F.sum("subtotal").cast("decimal(38,2)").alias("subtotal"),
        F.sum("total").cast("decimal(38,4)").alias("total"),
    )


def shipping_delay_by_shipper(headers: DataFrame) -> DataFrame:
    """Shipped, unshipped and late orders and shipping delay per shipper and year."""
    dated = headers.where(F.col("order_date").isNotNull()).withColumn(
        "_delay", whole_days(F.col("order_date"), F.col("shipped_date"))
    )
    grouped = dated.groupBy("shipper_id", F.year("order_date").alias("year")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_if(F.col("shipped_date").isNull()).alias("unshipped"),
        F.sum("_delay").alias("_delay_sum"),
        F.count("_delay").alias("_delay_n"),
        F.max("_delay").alias("max_delay_days"),
        F.count_if(F.col("shipped_date") > F.col("required_date")).alias("shipped_late"),
        F.count_if(F.col("_delay") < 0).alias("shipped_before_order"),
    )
    return grouped.select(
        "shipper_id",
        F.col("year").cast("int"),
        "order_count",
        "unshipped",
        F.when(F.col("_delay_n") > 0, F.col("_delay_sum").cast("double") / F.col("_delay_n").cast("double")).alias(
            "avg_delay_days"
        ),
        F.col("max_delay_days").cast("int"),
        "shipped_late",
        "shipped_before_order",
    )


def freight_by_shipper_country(headers: DataFrame, shippers: DataFrame) -> DataFrame:
    """Freight per shipper and destination country; missing freight counted apart."""
    grouped = headers.groupBy("shipper_id", "ship_country").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("freight").cast("decimal(38,4)").alias("freight_total"),
        F.count_if(F.col("freight").isNull()).alias("freight_missing"),
    )
    names = shippers.select("shipper_id", F.col("company_name").alias("shipper_name"))
    return grouped.join(names, "shipper_id", "left").select(
        "shipper_id", "ship_country", "shipper_name", "order_count", "freight_total", "freight_missing"
    )


def order_calendar(headers: DataFrame) -> DataFrame:
    """Every day from the first to the last order day with calendar names and order counts.

    The day range is generated from the two bounds; its size follows the
    calendar, not the data volume.
    """
    per_day = (
        headers.where(F.col("order_date").isNotNull())
        .groupBy(F.to_date("order_date").alias("calendar_date"))
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    bounds = per_day.agg(F.min("calendar_date").alias("_lo"), F.max("calendar_date").alias("_hi"))
    days = bounds.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi")).alias("calendar_date")
    )
    d = F.col("calendar_date")
    return days.join(per_day, "calendar_date", "left").select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.dayofmonth(d).alias("day_of_month"),
        month_name(d).alias("month_name"),
        day_name(d).alias("day_name"),
        F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
    )


def order_reference_check(
    headers: DataFrame, customers: DataFrame, employees: DataFrame, shippers: DataFrame
) -> DataFrame:
    """One row per order header and broken customer, employee or shipper reference.

    Each reference is checked on its distinct ids first (aggregated
    map-side), and only the ids that resolve to nothing are joined back to
    the headers, so a customer with a large share of all orders never meets
    the customer table row by row.
    """
    checked = headers.select("order_id", "customer_id", "employee_id", "shipper_id")
    for ref, table in (("customer_id", customers), ("employee_id", employees), ("shipper_id", shippers)):
        unknown = (
            headers.select(ref).where(F.col(ref).isNotNull()).distinct()
            .join(table.select(ref), ref, "left_anti")
            .withColumn(f"_{ref}_unknown", F.lit(True))
        )
        checked = checked.join(unknown, ref, "left")

    def problem(ref: str, name: str) -> F.Column:
        unknown = F.col(f"_{ref}_unknown").isNotNull()
        missing = F.struct(F.lit(f"missing_{name}").alias("problem"), F.lit(None).cast("bigint").alias("ref_id"))
        broken = F.struct(F.lit(f"unknown_{name}").alias("problem"), F.col(ref).alias("ref_id"))
        return F.when(F.col(ref).isNull(), missing).when(unknown, broken)

    problems = F.filter(
        F.array(problem("customer_id", "customer"), problem("employee_id", "employee"), problem("shipper_id", "shipper")),
        lambda p: p.isNotNull(),
    )
    return checked.select("order_id", F.explode(problems).alias("_p")).select(
        "order_id", F.col("_p.problem").alias("problem"), F.col("_p.ref_id").alias("ref_id")
    )


def fact_from_order_state(state: DataFrame) -> DataFrame:
    """The order fact from ``order_totals`` rows: rounding only after all lines are summed."""
    grouped = state.groupBy("customer_id", "employee_id", "shipper_id", "date_id", "freight").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("line_count").alias("line_count"),
        F.sum("gross").alias("_g"),
        F.sum("discount").alias("_d"),
        F.sum("subtotal").alias("_s"),
    )
    sub = cents(F.col("_s"), 38)
    return grouped.select(
        "customer_id", "employee_id", "shipper_id", "date_id", "order_count", "line_count",
        cents(F.col("_g"), 38).alias("gross_amount"),
        cents(F.col("_d"), 38).alias("discount_amount"),
        sub.alias("subtotal"),
        "freight",
        (sub + F.col("freight")).cast("decimal(38,4)").alias("total"),
    )


def order_totals(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order with a header: its fact keys, line count and exact sums of a batch of lines (no rounding yet).

    Lines are summed before the header join. Sums of these rows over several
    slices of the lines equal the rows computed over all of them.
    """
    return _orders_with_totals(headers, lines).select(
        "order_id", "customer_id", "employee_id", "shipper_id", "date_id", "freight", "line_count",
        F.col("_gross").cast("decimal(38,4)").alias("gross"),
        F.col("_discount").cast("decimal(38,8)").alias("discount"),
        F.col("_subtotal").cast("decimal(38,8)").alias("subtotal"),
    )


def merge_order_totals(state: DataFrame, delta: DataFrame) -> DataFrame:
    """Add per-order sums of new lines to stored per-order sums (orders are keyed by id)."""
    keys = ["order_id", "customer_id", "employee_id", "shipper_id", "date_id", "freight"]
    both = state.unionByName(delta)
    return both.groupBy("order_id").agg(
        *[F.first(k, ignorenulls=True).alias(k) for k in keys[1:]],
        F.sum("line_count").alias("line_count"),
        F.sum("gross").cast("decimal(38,4)").alias("gross"),
        F.sum("discount").cast("decimal(38,8)").alias("discount"),
        F.sum("subtotal").cast("decimal(38,8)").alias("subtotal"),
    )


def sales_by_month_and_weekday(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Orders, lines and amounts of the fact per month and weekday, named as the date dimension names them."""
    return fact.join(dates, "date_id").groupBy("year", "month", "month_name", "day_name").agg(
        F.sum("order_count").alias("order_count"),
        F.sum("line_count").alias("line_count"),
        F.sum("subtotal").cast("decimal(38,2)").alias("subtotal"),
        F.sum("total").cast("decimal(38,4)").alias("total"),
    )
