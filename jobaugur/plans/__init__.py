"""Runnable jobs that read tables, apply operators and write results.

``stages`` and ``maintenance`` hold the jobs that take explicit input and output paths, and ``run`` chains the stages.
In all other modules a job is a function ``(spark, data_dir)`` over a folder of conventionally named tables. Such a job
writes its outputs under ``workdir``, or to a scratch folder if none is given. Each ``*_sql`` module holds the DuckDB
reference queries for the corresponding job module, which the tests compare the jobs against.
"""
