"""Jobs: each reads the raw tables of a folder and returns one result DataFrame.

Every job is a function ``(spark, base_dir) -> DataFrame``. Modules also hold
reference SQL (DuckDB dialect, over views named after the raw tables) stating
what a job returns, used by the tests.
"""
