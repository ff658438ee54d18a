"""Runnable jobs: each takes (spark, data_dir) and returns the job's DataFrame.

`data_dir` is a folder holding the pipeline's tables as Parquet
(`topic_messages.parquet`, `lake_objects.parquet`, ...).  The jobs read the
tables they need, wire the operators together and return a lazy result.
"""
