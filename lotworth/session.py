"""SparkSession creation and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def get_session(app_name: str = "lotworth") -> SparkSession:
    """Return the active SparkSession or create one.

    Master, memory and partition counts are left to ``spark-submit``; plain ``python`` runs on
    all local cores. No result depends on the session's time zone or ANSI mode. A new session
    cleans up its checkpoints once they are no longer referenced.
    """
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    ).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in single-process local mode, which excludes ``local-cluster``."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of parallel tasks.

    On a cluster, executors may not have started yet, so the core count is only a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are turned off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
