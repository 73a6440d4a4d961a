"""Predefined plans for the college group's tables.

Each plan is a function of `(spark, data_dir)` that returns a DataFrame, where `data_dir` holds one `<name>.parquet` per
table. A plan runs an operator or job with fixed parameters. Plans that write data use a new scratch directory and
report on the written output. Each module has a `<module>_sql` companion with equivalent SQL queries for the tests.
"""
