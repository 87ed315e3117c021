"""Jobs: the detectors, reports and rule evaluation built from the operators.

Functions named for a result take ``(spark, tables_dir)`` and read the landed
tables below ``tables_dir`` (``<name>.parquet``); the lower-level functions
they call take DataFrames and can be reused on any source, including streams
where Spark allows it.
"""
