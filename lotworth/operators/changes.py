"""Keep a stored table up to date from a change data capture (CDC) feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotworth.operators.ranking import get_latest_per_key
from lotworth.session import get_parallelism
from lotworth.sources.storage import Output, Version, read_bucketed, write_bucketed

_ORDER_COLUMNS = ("changed_at", "change_id")


def with_default_change_columns(df: DataFrame) -> DataFrame:
    """Add default CDC metadata columns to rows that have never been changed."""
    return df.withColumns(
        {
            "changed_at": F.lit(None).cast("timestamp"),
            "change_id": F.lit(None).cast("bigint"),
            "deleted": F.lit(False),
        }
    )


def filter_active_rows(df: DataFrame) -> DataFrame:
    """Return the non-deleted rows, each with the ``change_id`` of its latest change."""
    return df.filter(~F.col("deleted")).drop("changed_at", "deleted")


def get_latest_changes(changes_df: DataFrame, key: str) -> DataFrame:
    return get_latest_per_key(changes_df, key, _ORDER_COLUMNS)


def apply_changes(target_df: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    """Upsert changes, keeping the latest row per key by ``changed_at``, then highest ``change_id``.

    Any change overrides a target row with a null ``change_id``. Such rows make up most of a table
    and are only anti-joined against the changed keys; the rest are deduplicated by aggregation.
    Pass the feed through ``get_latest_changes`` first so that a hot key does not skew the join.
    """
    initial_df = target_df.filter(F.isnull("change_id"))
    candidates_df = target_df.filter(F.isnotnull("change_id")).unionByName(changes_df)
    unchanged_df = initial_df.join(changes_df.select(key), key, "left_anti")
    return unchanged_df.unionByName(get_latest_changes(candidates_df, key))


class CdcTable:
    """A merge-on-read table: a snapshot with a unique key, plus the changes merged since.

    Each change is a full row image with ``changed_at``, ``change_id`` and ``deleted``.
    Deletes are kept as tombstones, so merges are idempotent and order-independent.

    A merge writes only its own changes, which are applied on read. The snapshot is bucketed by key,
    so only the changes are shuffled. Every ``merges_per_snapshot`` merges, the table is compacted
    into a new snapshot to keep reads cheap.
    """

    def __init__(
        self, spark: SparkSession, folder: str, key: str, merges_per_snapshot: int = 100
    ) -> None:
        self._spark = spark
        self._key = key
        self._merges_per_snapshot = merges_per_snapshot
        # Snapshot version n includes all change versions up to n.
        self._snapshots = Output(spark, f"{folder}/snapshots", keep=2)
        self._changes = Output(spark, f"{folder}/changes", keep=2 * merges_per_snapshot)

    def create_if_absent(self, df: DataFrame) -> None:
        if not self._snapshots.versions():
            self._write_snapshot(with_default_change_columns(df), 0)

    def merge(self, changes_df: DataFrame) -> None:
        with self._changes.publishing() as path:
            get_latest_changes(changes_df, self._key).write.parquet(path)
        snapshot, pending = self._versions()
        if len(pending) >= self._merges_per_snapshot:
            self._write_snapshot(self._resolved(snapshot, pending), pending[-1].number)

    def read(self) -> DataFrame:
        return filter_active_rows(self._resolved(*self._versions()))

    def _write_snapshot(self, df: DataFrame, version_number: int) -> None:
        with self._snapshots.publishing(version_number) as path:
            write_bucketed(df, path, self._key, buckets=get_parallelism(self._spark))

    def _versions(self) -> tuple[Version, list[Version]]:
        snapshot = self._snapshots.current()
        return snapshot, [
            v for v in self._changes.versions() if v.number > snapshot.number
        ]

    def _resolved(self, snapshot: Version, pending: list[Version]) -> DataFrame:
        snapshot_df = read_bucketed(self._spark, snapshot.path, self._key)
        if not pending:
            return snapshot_df
        changes_df = self._spark.read.schema(snapshot_df.schema).parquet(
            *[v.path for v in pending]
        )
        return apply_changes(snapshot_df, changes_df, self._key)
