"""Which products are ordered together.

An order's products form its basket, each product once. Every product of a
basket is paired with the ones after it, and pairs are counted as they arise,
before anything is shuffled. One order may hold a large part of all lines: a
basket of more than ``WIDE`` products is first dealt out product by product, so many
tasks share the work of pairing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.lines import current_lines

WIDE = 100


def order_baskets(lines: DataFrame) -> DataFrame:
    """Per order: its distinct ``products`` in ascending order, by the lines' latest versions."""
    pairs = current_lines(lines).select("order_id", "product_id").distinct()
    return pairs.groupBy("order_id").agg(F.sort_array(F.collect_list("product_id")).alias("products"))


def products_bought_together(baskets: DataFrame, wide: int = WIDE) -> DataFrame:
    """Per pair of products in one order at least: orders with both, with each, and their lift.

    ``baskets`` is read three times, so pass a stored table. The lift compares the
    orders with both to what chance alone would bring.
    """
    orders = baskets.count()
    later = F.expr("slice(products, place + 2, size(products))")

    def pairs(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("product_id").alias("product_a"), F.explode("later").alias("product_b"))

    def firsts(rows: DataFrame) -> DataFrame:
        placed = rows.select("products", F.posexplode("products").alias("place", "product_id"))
        return placed.select("product_id", later.alias("later"))

    narrow = firsts(baskets.where(F.size("products") <= wide))
    dealt = firsts(baskets.where(F.size("products") > wide)).repartition("product_id")
    together = pairs(narrow).union(pairs(dealt)).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    single = baskets.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    a, b = (single.select(F.col("product_id").alias(f"product_{x}"), F.col("orders").alias(f"orders_{x}")) for x in "ab")
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return together.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together").cast("double") * F.lit(orders) / by_chance).alias("lift"),
    )
