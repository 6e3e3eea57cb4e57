"""Trip analytics on Spark: load raw taxi drops into a lake and a typed table, report on them,
and compute ride-hail dashboard panels."""
