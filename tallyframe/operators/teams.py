"""Sales of whole teams, through every level of the reporting line.

Who belongs to whose team is worked out by joining the known pairs of manager
and member with themselves: each pass doubles the levels covered, and a loop of
managers adds nothing new, so the passes end. Sales meet the teams only as one
row per employee and year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.money import cents
from tallyframe.operators.sales import order_sales


def team_members(employees: DataFrame, folder: str) -> DataFrame:
    """Every (``manager_id``, ``employee_id``) pair of a manager and a person in the team, the manager included.

    Each pass is written to ``folder``, on storage that all executors share.
    """
    spark = employees.sparkSession
    known = employees.select("employee_id").distinct()
    reports = employees.select(F.col("reports_to").alias("manager_id"), "employee_id").where("manager_id != employee_id")
    reports = reports.join(known.withColumnRenamed("employee_id", "manager_id"), "manager_id", "left_semi")
    managers = reports.select("manager_id", F.col("manager_id").alias("employee_id"))
    pairs, size, step = reports.union(managers).distinct(), -1, 0
    while True:
        pairs.write.parquet(f"{folder}/team-{step}")
        pairs = spark.read.parquet(f"{folder}/team-{step}")
        before, size, step = size, pairs.count(), step + 1
        if size == before:
            return pairs
        further = pairs.select(F.col("manager_id").alias("employee_id"), F.col("employee_id").alias("member_id"))
        pairs = pairs.union(pairs.join(further, "employee_id").select("manager_id", "member_id")).distinct()


def manager_team_sales(lines: DataFrame, headers: DataFrame, team: DataFrame) -> DataFrame:
    """Per manager and year: team size, the team's orders, and net sales of the manager alone and of the team."""
    sales = order_sales(lines, headers).groupBy("employee_id", "year").agg(F.count(F.lit(1)).alias("orders"), F.sum("net").alias("net"))
    sizes = team.groupBy("manager_id").agg(F.count(F.lit(1)).alias("team_size"))
    own = F.when(F.col("employee_id") == F.col("manager_id"), F.col("net"))
    return team.join(sales, "employee_id").join(sizes, "manager_id").groupBy("manager_id", "year", "team_size").agg(
        F.sum("orders").alias("order_count"), cents(F.sum(own), 38).alias("own_net_amount"), cents(F.sum("net"), 38).alias("team_net_amount")
    ).select("manager_id", "year", "team_size", "order_count", "own_net_amount", "team_net_amount")
