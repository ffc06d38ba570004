"""Batch jobs over the used-car marketplace tables.

Each job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that
write output also take ``output_dir``, which defaults to a new directory in shared storage.
Each ``*_sql`` module holds the DuckDB reference queries used to test its companion module.
"""
