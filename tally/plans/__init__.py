"""End-to-end jobs.

Functions named after a job take ``(spark, tables_dir)``: they read the
Parquet tables they need from ``tables_dir`` and return the result DataFrame.
Jobs that write output put it in a new folder under the session's shared
``spark.checkpoint.dir``; their building blocks take DataFrames and explicit
output paths instead, for use on any other data.
"""
