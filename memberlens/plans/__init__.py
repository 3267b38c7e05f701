"""Complete jobs over a folder of tables. Each public job is a function ``(spark, root, ...)``
that reads ``<root>/<table>.parquet`` and returns a DataFrame (or runs its writes and returns
what it wrote)."""
