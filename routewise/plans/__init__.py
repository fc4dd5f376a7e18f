"""The archive's jobs.

Each job is a function of DataFrames, plus a ``*_job(spark, data_dir)``
wrapper that reads the tables it needs from a folder of Parquet tables.
Queries that also store a table write it under the session's shared work
folder (see :func:`routewise.session.work_dir`).
"""
