"""Named queries: functions of ``(spark, data_dir)`` over a directory of input tables.

A query that wraps a job runs it in a new scratch directory and returns the job's output.
Where a query has a DuckDB SQL equivalent, it is defined alongside as a ``*_SQL`` constant.
"""
