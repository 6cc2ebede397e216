"""Estimates for dashboards and quick what-if questions: sketches, samples, forecasts.

These jobs trade exactness for cost where the question allows it, each with a
stated error: a distinct count from HyperLogLog sketches, quantiles from a
rank-error-bounded summary, heavy hitters from map-side combined counts, and
revenue from a Bernoulli sample with its standard error.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.calendar import date_literal
from tallyframe.functions.text import folded_key, name_key
from tallyframe.operators.joins import join_lookup
from tallyframe.operators.sales import customer_month_sales, order_sales


def monthly_customer_sketches(lines: DataFrame, headers: DataFrame, customers: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per month of line modification: an HLL sketch of the customers of the joined lines.

    The sketches merge (``hll_union_agg``), so a dashboard can keep them per
    month and combine any range without rescanning lines. Lines are first
    reduced to distinct (month, order) pairs map-side, then to distinct
    (month, customer) pairs, and only these are looked up among the customers.
    """
    orders = lines.select(
        F.year("modified_at").alias("year"), F.month("modified_at").alias("month"), "order_id"
    ).distinct()
    pairs = orders.join(headers.select("order_id", "customer_id"), "order_id").select("year", "month", "customer_id").distinct()
    joined = pairs.join(customers.select("customer_id"), "customer_id", "left_semi")
    return joined.groupBy("year", "month").agg(F.hll_sketch_agg("customer_id", lg_k).alias("sketch"))


def approx_customers_per_month(lines: DataFrame, headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimated distinct customers per month; exact for small months.

    HLL with 2^14 buckets: relative standard error about 0.8%; below about
    1,500 customers the sketch is still in its exact coupon mode.
    """
    return monthly_customer_sketches(lines, headers, customers).select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        F.hll_sketch_estimate("sketch").cast("double").alias("customers_estimate"),
    )


def approx_line_net_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of stored line totals per month.

    ``percentile_approx`` returns values that occur in the data with a rank
    error of at most 1/accuracy, and merges partial summaries map-side.
    """
    grouped = (
        lines.where(F.col("line_total").isNotNull())
        .groupBy(F.year("modified_at").alias("year"), F.month("modified_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.percentile_approx("line_total", [0.5, 0.9, 0.99], accuracy).alias("_q"),
        )
    )
    return grouped.select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        "row_count",
        *[F.col("_q")[i].cast("decimal(38,6)").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def approx_top_products(lines: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Products on at least ``min_share`` of all line rows, with their row counts.

    Counts are combined map-side, so the shuffle carries one row per product
    per map task however skewed popularity is; the counts are exact, which
    meets any error bound.
    """
    total = lines.count()
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("estimated_rows"))
    return counts.where(F.col("estimated_rows") >= F.lit(total * min_share))


def sampled_monthly_revenue(
    lines: DataFrame,
    headers: DataFrame,
    customers: DataFrame,
    fraction: float = 0.1,
    seed: int = 17,
) -> DataFrame:
    """Monthly net revenue (month of modification, joined lines) estimated from a sample.

    Each line is kept with probability ``fraction`` (Bernoulli sampling,
    seeded). The Horvitz-Thompson estimate of a month's net is Σ line_total /
    fraction over sampled joined lines, with variance (1 − f) / f² · Σ line_total².
    Sampling happens in the scan; sampled lines are summed per (month,
    order) before the join to customers, so no order is joined line by line.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    sample = lines.sample(withReplacement=False, fraction=fraction, seed=seed).where(
        F.col("line_total").isNotNull()
    )
    total = F.col("line_total").cast("double")
    per_order = sample.groupBy(
        F.year("modified_at").alias("year"), F.month("modified_at").alias("month"), "order_id"
    ).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(total).alias("_s"),
        F.sum(total * total).alias("_s2"),
    )
    per_customer = per_order.join(headers.select("order_id", "customer_id"), "order_id").groupBy(
        "year", "month", "customer_id"
    ).agg(*[F.sum(c).alias(c) for c in ("_n", "_s", "_s2")])
    joined = per_customer.join(customers.select("customer_id"), "customer_id", "left_semi")
    grouped = joined.groupBy("year", "month").agg(
        F.sum("_n").alias("sample_rows"),
        F.sum("_s").alias("_s"),
        F.sum("_s2").alias("_s2"),
    )
    f = F.lit(float(fraction))
    std_err = F.sqrt((F.lit(1.0) - f) / (f * f) * F.col("_s2"))
    est = F.col("_s") / f
    return grouped.select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        "sample_rows",
        F.lit(float(fraction)).alias("fraction"),
        est.alias("estimated_net"),
        std_err.alias("std_error"),
        (est - F.lit(1.96) * std_err).alias("ci95_low"),
        (est + F.lit(1.96) * std_err).alias("ci95_high"),
    )


def revenue_forecast(
    lines: DataFrame,
    headers: DataFrame,
    customers: DataFrame,
    horizon: int = 3,
) -> DataFrame:
    """Linear-trend forecast of monthly net revenue per customer country.

    Monthly net per country (order-date month, current line versions) is
    fitted by least squares, y = a + b·t over the month number t, from five
    per-country sums, so the fit is one aggregation however long the history.
    Months without sales count as zero between a country's first and last
    month. Sales whose customer or country is unknown have no country to
    forecast and are left out. The forecast covers the ``horizon`` months after the last month of
    the whole history, with a 95% band from the residual standard deviation.
    """
    countries = customers.select("customer_id", folded_key(F.col("country")).alias("country_key"))
    monthly = (
        customer_month_sales(lines, headers)
        .join(countries, "customer_id")
        .where(F.col("country_key").isNotNull())
        .groupBy("country_key", (F.col("year") * 12 + F.col("month") - 1).alias("t"))
        .agg(F.sum("net").cast("double").alias("_y"))
    )
    spans = monthly.groupBy("country_key").agg(F.min("t").alias("_t0"), F.max("t").alias("_t1"))
    filled = (
        spans.select("country_key", F.explode(F.sequence("_t0", "_t1")).alias("t"))
        .join(monthly, ["country_key", "t"], "left")
        .withColumn("y", F.coalesce("_y", F.lit(0.0)))
    )
    t = F.col("t").cast("double")
    fit = filled.groupBy("country_key").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum(t).alias("st"),
        F.sum(F.col("y")).alias("sy"),
        F.sum(t * t).alias("stt"),
        F.sum(t * F.col("y")).alias("sty"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(0.0)
    fit = fit.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n")
    )
    resid = (
        filled.join(fit.select("country_key", "slope", "intercept", "n"), "country_key")
        .groupBy("country_key", "n")
        .agg(F.sum(F.pow(F.col("y") - (F.col("intercept") + F.col("slope") * t), 2)).alias("sse"))
        .select(
            "country_key",
            F.when(F.col("n") > 2, F.sqrt(F.col("sse") / (F.col("n") - 2))).alias("resid_sd"),
        )
    )
    last = monthly.agg(F.max("t")).first()[0]
    if last is None:
        last = 0
    projected = fit.select(
        "country_key", "slope", "intercept", "n",
        F.explode(F.sequence(F.lit(last + 1), F.lit(last + horizon))).alias("t"),
    )
    value = F.col("intercept") + F.col("slope") * F.col("t").cast("double")
    band = F.coalesce(F.col("resid_sd"), F.lit(0.0)) * F.lit(1.96)
    return projected.join(resid, "country_key").select(
        "country_key",
        (F.floor(F.col("t") / 12)).cast("int").alias("year"),
        (F.col("t") % 12 + 1).cast("int").alias("month"),
        value.alias("forecast_net"),
        (value - band).alias("lower_95"),
        (value + band).alias("upper_95"),
        F.col("n").cast("bigint").alias("history_months"),
    )


def customer_segments(lines: DataFrame, headers: DataFrame, as_of: date, scores: int = 5) -> DataFrame:
    """RFM segments: quantile scores for recency, frequency and spend, and a named segment.

    Score breakpoints are approximate quantiles over all customers: one
    aggregate row of ``scores - 1`` cut points per measure, read back as
    literals, so no window ever holds all customers. Score 5 is best: most recent, most
    orders, highest spend.
    """
    ref = date_literal(as_of)
    per_customer = (
        order_sales(lines, headers)
        .where(F.col("customer_id").isNotNull() & (F.col("order_date") < ref.cast("timestamp_ntz")))
        .groupBy("customer_id")
        .agg(
            F.datediff(ref, F.to_date(F.max("order_date"))).alias("recency_days"),
            F.count(F.lit(1)).alias("frequency"),
            F.coalesce(F.sum("net"), F.lit(0)).cast("double").alias("monetary"),
        )
    )
    probs = [i / scores for i in range(1, scores)]
    cuts = per_customer.agg(
        F.percentile_approx("recency_days", probs, 10_000).alias("_rc"),
        F.percentile_approx("frequency", probs, 10_000).alias("_fc"),
        F.percentile_approx("monetary", probs, 10_000).alias("_mc"),
    ).first()

    def score(value: str, cut: str, higher_is_better: bool) -> F.Column:
        points = cuts[cut] or []
        above = sum((F.when(F.col(value) > F.lit(p), 1).otherwise(0) for p in points), F.lit(0))
        return (above + 1) if higher_is_better else (F.lit(scores) - above)

    scored = per_customer.select(
        "customer_id",
        "recency_days",
        "frequency",
        F.round(F.col("monetary"), 2).alias("monetary"),
        score("recency_days", "_rc", False).cast("int").alias("r_score"),
        score("frequency", "_fc", True).cast("int").alias("f_score"),
        score("monetary", "_mc", True).cast("int").alias("m_score"),
    )
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    top = scores - 1
    segment = (
        F.when((r >= top) & (f >= top) & (m >= top), F.lit("champions"))
        .when((r >= top - 1) & (f >= top - 1), F.lit("loyal"))
        .when((r >= top) & (f <= 2), F.lit("new"))
        .when((r <= 2) & ((f >= top - 1) | (m >= top - 1)), F.lit("at_risk"))
        .when((r <= 2) & (f <= 2), F.lit("hibernating"))
        .otherwise(F.lit("needs_attention"))
    )
    return scored.withColumn("segment", segment)


def customer_name_duplicates(customers: DataFrame) -> DataFrame:
    """Customers whose normalised company name is shared by another customer id.

    The key (NFKC, trimmed, inner spaces collapsed, case-folded) is computed
    in an Arrow-batched UDF; grouping and the join back stay in the JVM, with
    no window holding a whole group.
    """
    keyed = customers.where(F.col("company_name").isNotNull()).select(
        "customer_id", "company_name", name_key(F.col("company_name")).alias("name_key")
    )
    groups = keyed.groupBy("name_key").agg(
        F.count_distinct("customer_id").alias("group_size"),
        F.min("customer_id").alias("canonical_id"),
    )
    shared = groups.where(F.col("group_size") >= 2)
    return join_lookup(keyed, shared, "name_key", spread_by=["customer_id"]).select(
        "customer_id", "company_name", "name_key", "group_size", "canonical_id"
    )

