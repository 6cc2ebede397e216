"""Ready-made queries: read a folder of tables, run a job, return a DataFrame."""
