"""Runnable batch jobs.

Each job takes a SparkSession and `data_dir`, the input table directory, and returns a DataFrame. Jobs that also write
tables or files take `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""
