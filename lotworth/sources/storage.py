"""Storage helpers for intermediate data and for replacing job outputs atomically."""

from __future__ import annotations

import logging
import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotworth.functions.columns import quoted
from lotworth.session import configured, is_local
from lotworth.sources.tables import create_small_df

log = logging.getLogger(__name__)

_PUBLISHED_MARKER = "_PUBLISHED"
_LAYOUT_SCHEMA = "buckets int, columns string"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="lotworth-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_session_path(spark: SparkSession, prefix: str) -> str:
    """Return a new path for data backing a lazy result. It is deleted on application exit."""
    folder = new_shared_path(spark, prefix)
    fs = _get_file_system(spark, folder)
    path = _hadoop_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return f"{folder}/data"


def exists(spark: SparkSession, path: str) -> bool:
    return _get_file_system(spark, path).exists(_hadoop_path(spark, path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path qualified with the scheme and working directory that Spark would use."""
    return (
        _get_file_system(spark, path)
        .makeQualified(_hadoop_path(spark, path))
        .toString()
    )


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows to the shared folder so that they survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_and_read(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write the rows as Parquet to a new path and read them back."""
    rows.write.parquet(path, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stored(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint_rows``, but as Parquet, so large datasets benefit from column pruning."""
    return _materialize(rows, new_session_path(rows.sparkSession, "rows"))


class ScratchFolder:
    """A temporary folder for intermediate data, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_shared_path(spark, "scratch")

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        path = _hadoop_path(self._spark, self._folder)
        _get_file_system(self._spark, self._folder).delete(path, True)

    def new_path(self) -> str:
        return f"{self._folder}/{uuid.uuid4().hex}"

    def store(self, rows: DataFrame) -> DataFrame:
        """Like ``stored``, but the result is only valid inside the ``with`` block."""
        return _materialize(rows, self.new_path())


def write_bucketed(rows: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write bucketed Parquet that, loaded by ``read_bucketed``, joins on ``key`` with no shuffle."""
    spark = rows.sparkSession
    writer = rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    with _temporary_table_name(spark) as name:
        writer.saveAsTable(name, "parquet", path=qualify_path(spark, path))
    layout = create_small_df(
        spark, [(buckets, rows.schema.toNullable().toDDL())], _LAYOUT_SCHEMA
    )
    layout.write.json(f"{path}/_layout")


def read_bucketed(spark: SparkSession, path: str, key: str) -> DataFrame:
    buckets, columns = spark.read.json(f"{path}/_layout/part-*", _LAYOUT_SCHEMA).first()
    location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    layout = (
        f"CLUSTERED BY ({quoted(key)}) SORTED BY ({quoted(key)}) INTO {buckets} BUCKETS"
    )
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet {layout} LOCATION '{location}'"
        )
        return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing for catalog tables. The table is external, so its files remain.
    """
    name = f"lotworth_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Write the tables concurrently as Parquet, each to a new subfolder named after it."""
    with ThreadPoolExecutor(len(tables)) as pool:
        futures = []
        for name, rows in tables.items():
            write = inheritable_thread_target(rows.sparkSession)(rows.write.parquet)
            futures.append(pool.submit(write, f"{folder}/{name}"))
        for write in futures:
            write.result()


class Version(NamedTuple):
    number: int
    path: str


class Output:
    """A versioned table or model that is replaced atomically. Supports one writer at a time.

    Each write goes to a new subfolder and is committed as the current version by a marker file.
    Readers never see partial output, an interrupted job leaves the previous version current, and a
    job can read the version it is replacing. Spark can read a table directly at ``current().path``.

    Retains the latest ``keep`` versions published by this instance. Versions from other runs are
    never deleted.
    """

    def __init__(self, spark: SparkSession, folder: str, keep: int = 3) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._keep = keep
        self._own: list[str] = []
        self._path = partial(_hadoop_path, spark)
        self._files = _get_file_system(spark, self.folder)

    def versions(self) -> list[Version]:
        """Return the published versions, oldest first."""
        markers = (
            self._files.globStatus(self._path(f"{self.folder}/v*/{_PUBLISHED_MARKER}"))
            or []
        )
        names = (marker.getPath().getParent().getName() for marker in markers)
        return sorted(
            Version(int(n[1:].split("-")[0]), f"{self.folder}/{n}") for n in names
        )

    def current(self) -> Version:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been published in {self.folder}")
        return versions[-1]

    @contextmanager
    def publishing(self, version_number: int | None = None) -> Iterator[str]:
        """Yield the path of the next version, and publish it if the block succeeds."""
        if version_number is None:
            version_number = (
                max((version.number for version in self.versions()), default=0) + 1
            )
        path = f"{self.folder}/v{version_number:08d}-{uuid.uuid4().hex[:8]}"
        yield path
        self._files.create(self._path(f"{path}/{_PUBLISHED_MARKER}"), False).close()
        log.info("Published %s", path)
        self._own.append(path)
        if len(self._own) > self._keep:
            self._files.delete(self._path(self._own.pop(0)), True)

    def replace(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Publish the rows as a new version of the table and read them back."""
        with self.publishing() as path:
            return write_and_read(rows, path, *partition_by)

    def read(
        self, schema: StructType | str | None = None, table: str = ""
    ) -> DataFrame:
        """Read the current version, or a single ``table`` within it.

        If a schema is given and nothing has been published, return an empty DataFrame.
        """
        if schema is None:
            return self.spark.read.parquet(f"{self.current().path}/{table}")
        latest_paths = [f"{version.path}/{table}" for version in self.versions()[-1:]]
        return self.spark.read.schema(schema).parquet(*latest_paths)


class BatchStore:
    """A folder with one ``batch=<batch_id>`` partition per micro-batch of a stream.

    Each batch is written to a hidden staging path and then renamed, so Spark can read the folder
    directly at any time and sees only complete batches. Publishing and counting never list
    earlier batches.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.pattern = self.path("*")
        self._files = _get_file_system(spark, self.folder)
        self._files.mkdirs(_hadoop_path(spark, self.folder))

    def path(self, batch_id: int | str) -> str:
        return f"{self.folder}/batch={batch_id}"

    def __contains__(self, batch_id: int) -> bool:
        return self._files.exists(_hadoop_path(self.spark, self.path(batch_id)))

    def count(self) -> int:
        """Count the batches by binary search, relying on batch IDs being consecutive from 0."""
        upper_bound = 1
        while upper_bound in self:
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, key=lambda batch_id: batch_id not in self
        )

    @contextmanager
    def publishing(self, batch_id: int) -> Iterator[str]:
        """Yield a staging path for a batch, and publish it if the block succeeds."""
        staging_path = f"{self.folder}/_draft-{uuid.uuid4().hex}"
        yield staging_path
        paths = (
            _hadoop_path(self.spark, path)
            for path in (staging_path, self.path(batch_id))
        )
        if batch_id in self or not self._files.rename(*paths):
            raise OSError(f"Could not publish {self.path(batch_id)}")

    def read(self, schema: StructType) -> DataFrame:
        """Read all published batches."""
        return self.spark.read.schema(schema).parquet(self.folder).select(schema.names)


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    """Materialize as Parquet. This truncates the lineage, so shuffle files are deleted eagerly."""
    with configured(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return write_and_read(rows, path)


def _hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _get_file_system(spark: SparkSession, path: str) -> JavaObject:
    """Return the Hadoop ``FileSystem`` for the path.

    PySpark has no file system API, and Hadoop's supports every storage backend that Spark does.
    """
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return _hadoop_path(spark, path).getFileSystem(hadoop_conf)
