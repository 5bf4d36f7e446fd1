"""DataFrame-in, DataFrame-out operators of the warehouse, lake and run-metrics jobs."""
