"""Batch jobs that read a data directory and return a result.

Every job takes ``(spark, data_dir)``, where the directory holds one ``<table>.parquet`` per input table. Jobs
that write tables, reports or models also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. To rerun or resume a job, pass the same ``out_dir``.
"""
