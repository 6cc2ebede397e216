"""Sales analytics by order date over the current state of the order lines.

"Sales rows" are the latest version of every line joined to a header that has
an order date. Each line's net is unit_price × quantity × (1 − discount), a
NULL discount counting as none, kept exact until the final two-place rounding.

Plan shape: the latest versions are summed per order (or per order and
product) before the join to headers, so the join is one-to-one on order id
and no order, however large, is shuffled whole. Every report then groups the
per-order rows on its own keys with partial aggregation. Top-k reports use a
``row_number`` filter, which Spark turns into a partial group limit ahead of
the shuffle, so each year or month moves at most k rows per map task.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.calendar import date_literal, month_index, ts_literal
from tallyframe.functions.money import cents, line_net
from tallyframe.functions.text import folded_key, strip_space
from tallyframe.operators.lines import current_lines
from tallyframe.operators.warehouse import employee_regions

HEADER_KEYS = ["order_id", "customer_id", "employee_id", "shipper_id", "order_date", "freight"]


def order_sales(lines: DataFrame, headers: DataFrame, by_product: bool = False) -> DataFrame:
    """One row per order (and product) with line count, units and exact net.

    Columns: the header keys, ``year``, ``month`` of order date, and
    ``lines``, ``units``, ``net`` (NULL when every net is NULL).
    """
    net = line_net(F.col("unit_price"), F.col("quantity"), F.col("discount"))
    keys = ["order_id", "product_id"] if by_product else ["order_id"]
    per_order = current_lines(lines).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(net).alias("net"),
    )
    dated = headers.where(F.col("order_date").isNotNull()).select(
        *HEADER_KEYS,
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
    )
    return per_order.join(dated, "order_id")


def _net(col: str = "net") -> F.Column:
    return cents(F.sum(col), 38).alias("net_amount")


def revenue_by_customer_month(lines: DataFrame, headers: DataFrame) -> DataFrame:
    return order_sales(lines, headers).groupBy("customer_id", "year", "month").agg(
        F.sum("lines").alias("line_count"),
        F.count(F.lit(1)).alias("order_count"),
        _net(),
    )


def customer_month_sales(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Per (customer, year, month): line rows, orders and exact net.

    Reduces the order rows to at most one row per customer and month before
    any join on customer id, so a customer with a large share of all orders
    adds one row per month to that join, not one per order.
    """
    return order_sales(lines, headers).groupBy("customer_id", "year", "month").agg(
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("net").alias("net"),
    )


def revenue_by_country_month(lines: DataFrame, headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Net sales per customer country spelling (case and edge spaces folded) and month."""
    countries = customers.select("customer_id", folded_key(F.col("country")).alias("country_key"))
    sales = customer_month_sales(lines, headers).join(countries, "customer_id", "left")
    return sales.groupBy("country_key", "year", "month").agg(
        F.sum("lines").alias("line_count"),
        F.sum("orders").alias("order_count"),
        F.count("customer_id").alias("customer_count"),
        _net(),
    )


def revenue_by_region_month(
    lines: DataFrame,
    headers: DataFrame,
    employee_territories: DataFrame,
    territories: DataFrame,
    regions: DataFrame,
) -> DataFrame:
    """Net sales per employee region and month; an order counts in each region of its employee."""
    names = (
        employee_regions(employee_territories, territories, regions)
        .select("employee_id", strip_space(F.col("region")).alias("region"))
        .distinct()
    )
    # Each order has one employee, so per-employee order counts add up to distinct orders.
    per_employee = order_sales(lines, headers).groupBy("employee_id", "year", "month").agg(
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("net").alias("net"),
    )
    sales = per_employee.join(names, "employee_id", "left")
    return sales.groupBy("region", "year", "month").agg(
        F.sum("lines").alias("line_count"),
        F.sum("orders").alias("order_count"),
        _net(),
    )


def revenue_by_shipper_month(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Net sales and freight per shipper and month; each order's freight counted once."""
    return order_sales(lines, headers).groupBy("shipper_id", "year", "month").agg(
        F.sum("lines").alias("line_count"),
        F.count(F.lit(1)).alias("order_count"),
        _net(),
        F.sum("freight").cast("decimal(38,4)").alias("freight"),
    )


def revenue_by_employee_year(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Orders, customers served and net per employee and year (customers counted per group first)."""
    per_customer = order_sales(lines, headers).groupBy("employee_id", "year", "customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("net").alias("net"),
    )
    return per_customer.groupBy("employee_id", "year").agg(
        F.sum("orders").alias("order_count"),
        F.count("customer_id").alias("customer_count"),
        _net(),
    )


def revenue_by_product_month(lines: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """Units and net per product and month, with the product's category."""
    grouped = order_sales(lines, headers, by_product=True).groupBy("product_id", "year", "month").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.sum("lines").alias("line_count"),
        _net(),
    )
    categories = products.select("product_id", "category")
    return grouped.join(categories, "product_id", "left").select(
        "product_id", "category", "year", "month", "units", "line_count", "net_amount"
    )


def top_customers_by_year(lines: DataFrame, headers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest net sales per year, with their share of the year."""
    per_customer = (
        order_sales(lines, headers)
        .where(F.col("customer_id").isNotNull())
        .groupBy("year", "customer_id")
        .agg(_net())
        .where(F.col("net_amount").isNotNull())
    )
    totals = per_customer.groupBy("year").agg(F.sum("net_amount").alias("_year_net"))
    order = Window.partitionBy("year").orderBy(F.col("net_amount").desc(), F.col("customer_id").asc())
    top = per_customer.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(totals, "year").select(
        F.col("year").cast("int"),
        F.col("rank").cast("int"),
        "customer_id",
        "net_amount",
        (F.col("net_amount").cast("double") / F.col("_year_net").cast("double")).alias("share"),
    )


def top_products_by_month(lines: DataFrame, headers: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by units per month of order date."""
    per_product = (
        order_sales(lines, headers, by_product=True)
        .groupBy("year", "month", "product_id")
        .agg(F.sum("units").cast("bigint").alias("units"))
    )
    order = Window.partitionBy("year", "month").orderBy(F.col("units").desc(), F.col("product_id").asc())
    return (
        per_product.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(F.col("year").cast("int"), F.col("month").cast("int"), F.col("rank").cast("int"), "product_id", "units")
    )


def monthly_net(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Net sales per month of order date, rounded to cents."""
    return order_sales(lines, headers).groupBy("year", "month").agg(_net())


def revenue_restatements(lines: DataFrame, headers: DataFrame, cutoff: datetime) -> DataFrame:
    """Order months whose net sales changed after ``cutoff``, as reported then against now.

    ``reported_net`` uses the line versions written before ``cutoff``;
    ``current_net`` uses all of them. ``late_rows`` counts line rows written
    at or after ``cutoff`` for orders of that month. Only months whose net
    changed, or that received late rows, are listed.
    """
    before = F.col("modified_at") < ts_literal(cutoff)
    reported = monthly_net(lines.where(before), headers).withColumnRenamed("net_amount", "reported_net")
    current = monthly_net(lines, headers).withColumnRenamed("net_amount", "current_net")
    dated = headers.where(F.col("order_date").isNotNull()).select(
        "order_id", F.year("order_date").alias("year"), F.month("order_date").alias("month")
    )
    late_per_order = lines.where(~before).groupBy("order_id").agg(F.count(F.lit(1)).alias("_late"))
    late = late_per_order.join(dated, "order_id").groupBy("year", "month").agg(F.sum("_late").alias("late_rows"))
    joined = current.join(reported, ["year", "month"], "full").join(late, ["year", "month"], "left")
    change = (F.coalesce("current_net", F.lit(0)) - F.coalesce("reported_net", F.lit(0))).cast("decimal(38,2)")
    return joined.select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        "reported_net",
        "current_net",
        change.alias("change"),
        F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
    ).where((F.col("change") != 0) | (F.col("late_rows") > 0) | F.col("reported_net").isNull() | F.col("current_net").isNull())


def revenue_month_over_month(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Monthly net with the change against the previous calendar month.

    The previous month is found by a join on the month number, not by the
    previous row, so a month without sales leaves the next month's change NULL.
    The monthly table has one row per calendar month, so both sides are tiny.
    """
    months = monthly_net(lines, headers).withColumn("_m", F.col("year") * 12 + F.col("month"))
    prev = months.select((F.col("_m") + 1).alias("_m"), F.col("net_amount").alias("prev_net_amount"))
    joined = months.join(prev, "_m", "left")
    change = (F.col("net_amount") - F.col("prev_net_amount")).cast("decimal(38,2)")
    pct = F.when(
        F.col("prev_net_amount").isNotNull() & (F.col("prev_net_amount") != 0),
        change.cast("double") / F.col("prev_net_amount").cast("double"),
    )
    return joined.select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        "net_amount",
        "prev_net_amount",
        change.alias("change"),
        pct.alias("pct_change"),
    )


def revenue_year_to_date(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Monthly net with the running total of the year (a window over at most 12 rows)."""
    running = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly_net(lines, headers).select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        "net_amount",
        F.sum("net_amount").over(running).cast("decimal(38,2)").alias("ytd_net_amount"),
    )


def employee_sales_rank(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Employees ranked by net sales within each year; equal amounts share a rank.

    A year's window holds one row per employee of that year; the employee
    table is a small reference table, so the partition stays small.
    """
    per_employee = (
        order_sales(lines, headers)
        .where(F.col("employee_id").isNotNull())
        .groupBy("year", "employee_id")
        .agg(_net())
        .where(F.col("net_amount").isNotNull())
    )
    by_year = Window.partitionBy("year")
    return per_employee.select(
        F.col("year").cast("int"),
        "employee_id",
        "net_amount",
        F.rank().over(by_year.orderBy(F.col("net_amount").desc())).cast("int").alias("rank"),
        F.count(F.lit(1)).over(by_year).alias("employee_count"),
    )


def customer_rfm(lines: DataFrame, headers: DataFrame, as_of: date) -> DataFrame:
    """Recency (days), frequency (orders) and monetary value (net) per customer before ``as_of``."""
    ref = date_literal(as_of)
    sales = order_sales(lines, headers).where(
        F.col("customer_id").isNotNull() & (F.col("order_date") < ref.cast("timestamp_ntz"))
    )
    return sales.groupBy("customer_id").agg(
        F.datediff(ref, F.to_date(F.max("order_date"))).cast("int").alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        cents(F.sum("net"), 38).alias("monetary"),
    )


def customer_activity_span(headers: DataFrame) -> DataFrame:
    """First and last order, order count, active months and mean gap per customer."""
    dated = headers.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    per_month = dated.groupBy("customer_id", month_index(F.col("order_date")).alias("_m")).agg(
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"),
        F.count(F.lit(1)).alias("_orders"),
    )
    grouped = per_month.groupBy("customer_id").agg(
        F.min("_first").alias("first_order"),
        F.max("_last").alias("last_order"),
        F.sum("_orders").alias("order_count"),
        F.count(F.lit(1)).alias("active_months"),
    )
    span_days = F.floor(
        F.timestamp_diff("MICROSECOND", F.col("first_order"), F.col("last_order")) / F.lit(86_400_000_000)
    )
    return grouped.select(
        "customer_id",
        "first_order",
        "last_order",
        "order_count",
        "active_months",
        F.when(
            F.col("order_count") > 1,
            span_days.cast("double") / (F.col("order_count") - 1).cast("double"),
        ).alias("avg_gap_days"),
    )


def customer_cohort_retention(headers: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort that orders again k months later.

    Orders are reduced to distinct (customer, month) pairs first, so a customer
    with a very large number of orders contributes at most one row per month.
    """
    active = (
        headers.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", month_index(F.col("order_date")).alias("_m"))
        .distinct()
    )
    cohorts = active.groupBy("customer_id").agg(F.min("_m").alias("_cohort"))
    sizes = cohorts.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (
        active.join(cohorts, "customer_id")
        .groupBy("_cohort", (F.col("_m") - F.col("_cohort")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    return counts.join(sizes, "_cohort").select(
        (F.floor(F.col("_cohort") / 12)).cast("int").alias("cohort_year"),
        (F.col("_cohort") % 12 + 1).cast("int").alias("cohort_month"),
        F.col("months_since").cast("int"),
        "cohort_size",
        "active",
        (F.col("active").cast("double") / F.col("cohort_size").cast("double")).alias("retention"),
    )


#: The cube's dimensions, named as in ``split_by``, with their columns.
CUBE_DIMENSIONS = {"year": "year", "country": "country_key", "category": "category", "shipper": "shipper_id"}
#: Sort orders of the dimensions, each with the numbers of leading ones that make up a split: all 16 in six sorts.
CUBE_SORTS = (
    (("year", "country", "category", "shipper"), (0, 1, 2, 3, 4)),
    (("country", "category", "shipper", "year"), (1, 2, 3)),
    (("category", "shipper", "year", "country"), (1, 2, 3)),
    (("shipper", "year", "country", "category"), (1, 2, 3)),
    (("year", "category", "country", "shipper"), (2,)),
    (("country", "shipper", "year", "category"), (2,)),
)

#: Orders that one task sorts at a time, about.
CUBE_PART_ORDERS = 50_000


def order_cube(lines: DataFrame, headers: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales by year, customer country, product category and shipper, with every subtotal up to the grand total.

    A customer's sales are one row per combination of dimension values. For every
    split, one row of each customer and combination is marked, so the distinct customers of any
    subtotal are a sum of marks. The same holds for orders, within which only the category
    varies. So only the few combinations over all customers are repeated for the splits.
    """
    categories = products.select("product_id", "category")
    keys = ["customer_id", "shipper_id", "year"]
    sales = order_sales(lines, headers, by_product=True).join(categories, "product_id", "left").groupBy("order_id", *keys, "category").agg(
        F.sum("lines").alias("lines"), F.sum("net").alias("net")
    )
    within_order = Window.partitionBy("order_id", *keys).orderBy("category")
    rows = sales.withColumn("first", F.row_number().over(within_order) == 1).groupBy(*keys, "category").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("orders"), F.count_if("first").alias("whole_orders"), F.sum("net").alias("net")
    )
    countries = customers.select("customer_id", folded_key(F.col("country")).alias("country_key"))
    # Compressed, these rows are tiny beside the memory that their sorts take, so their number sets the parts, not their bytes.
    shuffled = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(shuffled, -(-headers.count() // CUBE_PART_ORDERS))
    rows = rows.join(countries, "customer_id", "left").repartition(parts, "customer_id")

    splits = {}
    for order, sizes in CUBE_SORTS:
        columns = [CUBE_DIMENSIONS[d] for d in order]
        for n in sizes:
            named = [d for d in CUBE_DIMENSIONS if d in order[:n]]
            mark = splits[",".join(named)] = "_".join(["customers", *named])
            combination = Window.partitionBy("customer_id", *columns[:n]).orderBy(*(columns[n:] or columns))
            rows = rows.withColumn(mark, F.col("customer_id").isNotNull() & (F.row_number().over(combination) == 1))
    cells = rows.groupBy(*CUBE_DIMENSIONS.values()).agg(
        *[F.sum(c).alias(c) for c in ("lines", "orders", "whole_orders", "net")], *[F.count_if(m).alias(m) for m in splits.values()]
    )
    split = F.explode(F.array(*[
        F.struct(F.lit(s).alias("split_by"), F.col(m).alias("customers"), F.col("orders" if "category" in s else "whole_orders").alias("orders"))
        for s, m in splits.items()
    ])).alias("split")
    named = F.split("split.split_by", ",")
    return cells.select(*CUBE_DIMENSIONS.values(), "lines", "net", split).select(
        "split.*", *[F.when(F.array_contains(named, d), F.col(c)).alias(c) for d, c in CUBE_DIMENSIONS.items()], "lines", "net"
    ).groupBy("split_by", *CUBE_DIMENSIONS.values()).agg(
        F.sum("lines").alias("line_count"), F.sum("orders").alias("order_count"), F.sum("customers").alias("customer_count"), _net()
    )
