"""strata: a Spark-native loader for layered (landing / stage / store) warehouses.

The package turns dated snapshot feeds into current-state tables, flattens saved
API pages into those feeds, converts lake CSV files to typed Parquet, talks to
databases over JDBC and reports job-run timings and costs. Every function takes
and returns Spark DataFrames; the heavy lifting is left to Catalyst.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
