"""Named queries: each binds operators to tables in a data folder.

Every function takes ``(spark, data_dir)`` (plus optional parameters with
defaults) and returns a lazy DataFrame. Where a query's result can be stated
in plain SQL, the SQL sits beside it as a module constant named for what it
computes; the test suite runs it on DuckDB and compares.
"""
