"""One master record per company, and orders and loans that point to it.

Customers whose names agree but for case, white space and Unicode form are one
company. Its smallest customer id becomes the master id; contact, city and
country each come from the latest registration that states one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import name_key
from tallyframe.operators.joins import join_lookup


def master_ids(customers: DataFrame) -> DataFrame:
    """The map from every ``customer_id`` to its company's ``master_id``."""
    keyed = customers.select("customer_id", name_key(F.col("company_name")).alias("key"))
    masters = keyed.groupBy("key").agg(F.min("customer_id").alias("master_id"))
    # A customer without a name is a company of its own.
    return join_lookup(keyed, masters, "key", "left", spread_by=["customer_id"]).select(
        "customer_id", F.when(F.col("key").isNull(), F.col("customer_id")).otherwise(F.col("master_id")).alias("master_id")
    )


def with_master_ids(rows: DataFrame, masters: DataFrame) -> DataFrame:
    """``rows`` with each known ``customer_id`` replaced by its master id; unknown and NULL ids stay."""
    found = join_lookup(rows, masters, "customer_id", "left")
    return found.withColumn("customer_id", F.coalesce("master_id", "customer_id")).select(rows.columns)


def customer_master(customers: DataFrame, headers: DataFrame, loans: DataFrame, masters: DataFrame) -> DataFrame:
    """One row per company with its registrations, orders and loans; ``masters`` is the map of ``master_ids``."""
    # Summed per customer first, so a customer with very many orders joins as one row.
    orders = headers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    lent = loans.select("customer_id", "loan_id").distinct().groupBy("customer_id").agg(F.count(F.lit(1)).alias("loans"))

    def latest(column: str) -> Column:
        stated = F.when(F.col(column).isNotNull(), F.struct("created_at", "customer_id", column))
        return F.max(stated)[column].alias(column)

    rows = customers.join(masters, "customer_id").join(orders, "customer_id", "left").join(lent, "customer_id", "left")
    return rows.groupBy("master_id").agg(
        F.max(F.when(F.col("customer_id") == F.col("master_id"), F.col("company_name"))).alias("company_name"),
        latest("contact_name"), latest("city"), latest("country"),
        F.count(F.lit(1)).alias("registrations"),
        F.min("created_at").alias("first_created_at"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce(F.sum("loans"), F.lit(0)).cast("bigint").alias("loan_count"),
    )


STATED = ["contact_name", "city", "country"]


def company_versions(customers: DataFrame, masters: DataFrame) -> DataFrame:
    """Every company's versions: contact, city and country, and from when until when they held.

    Each registration states all three anew; one that changes none starts no version.
    """
    moment = Window.partitionBy("master_id", "created_at").orderBy(F.desc("customer_id"))
    # A company has few registrations, however many orders it places.
    ordered = Window.partitionBy("master_id").orderBy("created_at")
    rows = customers.join(masters, "customer_id").withColumn("place", F.row_number().over(moment)).where("place = 1")
    stated = F.struct(*STATED)
    before = F.lag(stated).over(ordered)
    rows = rows.withColumn("new", before.isNull() | ~before.eqNullSafe(stated)).where("new")
    return rows.select(
        "master_id", F.row_number().over(ordered).alias("version"), F.col("created_at").alias("valid_from"),
        F.lead("created_at").over(ordered).alias("valid_to"), *STATED,
    )


def with_versions(headers: DataFrame, masters: DataFrame, versions: DataFrame) -> DataFrame:
    """``headers`` with the ``master_id`` of each order's company and the ``version`` valid on the order date.

    Orders older than the first version belong to it. The company's starting times
    travel with the customer id, so one join on that id finds both.
    """
    starts = versions.groupBy("master_id").agg(F.collect_list("valid_from").alias("starts"))
    known = masters.join(starts, "master_id").select("customer_id", "master_id", "starts")
    begun = F.size(F.filter("starts", lambda s: s <= F.col("order_date")))
    version = F.when(F.col("order_date").isNotNull() & F.col("master_id").isNotNull(), F.greatest(begun, F.lit(1)))
    return join_lookup(headers, known, "customer_id", "left").select(*headers.columns, "master_id", version.alias("version"))


def customer_history(versions: DataFrame, orders: DataFrame) -> DataFrame:
    """The versions with the number of orders placed under each."""
    counts = orders.where(F.col("version").isNotNull()).groupBy("master_id", "version").agg(F.count(F.lit(1)).alias("orders"))
    return versions.join(counts, ["master_id", "version"], "left").select(
        "master_id", "version", "valid_from", "valid_to", *STATED, F.coalesce("orders", F.lit(0)).cast("bigint").alias("order_count")
    )
