"""Named queries over a data directory: functions that take `(spark, data_dir)` and return a DataFrame.

Export queries write to a new location in the shared directory. Queries that can be expressed in plain SQL have a
matching `*_SQL` constant with the DuckDB equivalent, and the tests compare the two results.
"""
