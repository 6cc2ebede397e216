"""tallyframe: sales, lending and order star-schema jobs on Spark DataFrames.

The package turns raw order, customer and loan tables into monthly revenue
snapshots, an order star schema and loan amortization schedules with HTML
statements. Every job is a DataFrame-in, DataFrame-out function built from
Spark's own operators, so Catalyst prunes columns, pushes filters into the
Parquet scans and plans the shuffles.

Layout:

- ``sources``: declared schemas and readers of the raw tables, the revenue
  ledger and the helpers that publish tables atomically.
- ``functions``: column expressions shared by the jobs (money rounding,
  calendar names, text normalisation).
- ``operators``: the jobs themselves, taking and returning DataFrames.
- ``plans``: ready-made queries that read a folder of tables and run a job.
- ``streaming``: the same jobs kept up to date from a stream of rows.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
