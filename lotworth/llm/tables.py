"""Helpers for reading and sampling the Parquet tables of a text corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotworth.llm.frames import uniform
from lotworth.sources.storage import exists


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<table_name>.parquet``, which may be a file or directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def has_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    return exists(spark, f"{data_dir}/{table_name}.parquet")


def sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows for model training, using a hash of ``doc_id``."""
    random_value = uniform(0, F.col("doc_id"))
    # Downsample first, since a limit collects the top rows of every partition in a single task.
    sampled_labels = labels.filter(random_value * labels.count() <= 2 * limit)
    return sampled_labels.distinct().orderBy(random_value, *labels.columns).limit(limit)
