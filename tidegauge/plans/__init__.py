"""Named queries: functions that take ``(spark, data_dir)`` and run a job or report on a folder of Parquet tables.

Jobs that persist results write to a new folder under ``spark.checkpoint.dir``. Each ``*_sql`` module holds
reference DuckDB SQL for the corresponding query module, which the tests use to compute expected results.
"""
