"""Predefined queries over a data directory that holds the register's tables as `<name>.parquet`.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that write output also take `out_dir`,
which defaults to a new directory under `spark.checkpoint.dir`.

Unless a query says otherwise, rows are not deduplicated, strings are compared exactly as stored, and ties
are broken in ascending order with nulls last. A *usable* case has an event date and finite coordinates. An
area's or category's *daily series* starts no earlier than 2016 and is zero-filled on days without cases.

Each `*_sql` module holds equivalent DuckDB SQL for its sibling module, which the tests use as a reference.
"""
