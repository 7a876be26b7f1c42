"""Jobs and reports that run on a data folder: each takes `(spark, data_dir)` and returns a DataFrame.

Jobs that write tables take an `output_dir`, which defaults to a new folder under `spark.checkpoint.dir`.
Each module's `_sql` counterpart defines equivalent DuckDB queries, which the tests use as a reference.
"""
