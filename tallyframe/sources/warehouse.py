"""Publishing the order star schema as named tables of one database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.sources.storage import VersionedTable


def publish_star_schema(
    spark: SparkSession, frames: dict[str, DataFrame], database: str, location: str
) -> dict[str, str]:
    """Write each frame as a new version of its table, then switch the catalog to it.

    Dimensions go first and the fact last, so a reader that finds the new fact
    also finds the dimensions it refers to. Each switch is one catalog update
    to a fully written directory: readers see the old table or the new one,
    never a mix. Earlier versions stay on storage for readers still using them.
    Returns the qualified table names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}/_database'")
    order = [n for n in frames if n != "fact_orders"] + [n for n in frames if n == "fact_orders"]
    names = {}
    for name in order:
        df = frames[name]
        table = VersionedTable(spark, f"{location}/{name}", df.schema)
        table.commit(df)
        qualified = f"`{database}`.`{name}`"
        table.register(qualified)
        names[name] = qualified
    return names
