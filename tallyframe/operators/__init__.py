"""The jobs: DataFrame-in, DataFrame-out functions."""
