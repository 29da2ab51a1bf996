"""Predefined queries over a data directory. Each public function takes `(spark, data_dir)` and returns a DataFrame.

Queries that write tables use a new lakehouse under `spark.checkpoint.dir`. To write to a custom
location, call the underlying jobs in `tripstrata.plans` and `tripstrata.streaming`.

Each `*_sql` module holds DuckDB reference queries for the matching module, used by tests as an independent check.
"""
