"""Index web archives by URL and time using a parallel external merge sort.

Each task sorts its captures into runs. Sampled splitters range-partition all runs at the same keys,
and a loser tree merges the runs in each range into one index partition. Splitters are full sort
keys, so a URL with a very large capture history spans multiple partitions.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from lotworth.llm.groups import with_group_position
from lotworth.llm.words import to_list_array
from lotworth.session import get_parallelism
from lotworth.sources.storage import ScratchFolder, stored

Item = TypeVar("Item")

SORT_COLUMNS = ("url_key", "captured_at", "record_id", "archive", "offset")
# Caps the number of splitters broadcast to every task. Past this limit, partitions grow instead.
MAX_PARTITIONS = 100_000

_SAMPLES_PER_PARTITION = 50
# Scheme, user, www, host, port, path and query of a URL; matches any string.
_URL_PATTERN = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?"
    r"(\[[^/?#]*\]|[^/?#:]*)([^/?#]*)/?([^?#]*)\??([^#]*)"
)


def url_key(url: Column) -> Column:
    """Build a SURT-style key that sorts a site's pages together: ``com,example,blog)/a?x=1&y=2``.

    Lowercases the URL, reverses the host, sorts the query parameters, and strips the scheme, user,
    leading ``www``, port 80 or 443 and fragment. A null URL is treated as empty.
    """
    lower_url = F.lower(F.coalesce(url, F.lit("")))
    host, port, path, query = (
        F.regexp_extract(lower_url, _URL_PATTERN, group) for group in range(1, 5)
    )
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.concat_ws(
        "",
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.when(~port.isin(":80", ":443"), port),
        F.lit(")/"),
        path,
        F.when(query != "", F.concat(F.lit("?"), sorted_query)),
    )


def build_capture_index(
    records: DataFrame, captures_per_part: int = 200_000
) -> DataFrame:
    """Add ``url_key``, ``part`` and ``place`` to records from ``read_archives``, without payloads.

    Sorting by the zero-based ``part`` and ``place`` orders rows by URL key and capture time, with
    ties broken by record id, archive and offset. Duplicate rows are preserved. To merge indexes,
    or add new archives to one, pass the union of their rows.
    """
    spark = records.sparkSession
    with ScratchFolder(spark) as scratch:
        keyed_df = records.drop("part", "place").withColumn(
            "url_key", url_key(F.col("url"))
        )
        staged_df = scratch.store(
            keyed_df.select(_sort_key().alias("key"), F.struct("*").alias("row"))
        )
        splitters = spark.sparkContext.broadcast(
            _sample_partition_bounds(staged_df, captures_per_part)
        )
        run_col = F.array(F.struct("key", "row")).alias("run")
        runs_df = staged_df.sortWithinPartitions("key").mapInArrow(
            partial(_partition_sorted_runs, splitters=splitters),
            staged_df.select(
                F.lit(0).cast("long").alias("part"), run_col
            ).schema.toNullable(),
        )
        schema = staged_df.select("row").schema.add("part", "long").add("place", "long")
        arrow_schema = to_arrow_schema(schema)
        merged_df = runs_df.groupBy("part").applyInArrow(
            lambda runs: _merge_sorted_runs(runs).cast(arrow_schema), schema
        )
        return stored(merged_df.select("row.*", "part", "place"))


def add_capture_history(index: DataFrame) -> DataFrame:
    """Add ``capture_no``, the row's zero-based position within its URL key, and ``n_captures``."""
    nested_df = index.drop("capture_no", "n_captures").select(
        F.struct("*").alias("row")
    )
    numbered_df = with_group_position(
        nested_df, F.col("row.url_key"), F.col("row.part"), ["row.place"]
    )
    return numbered_df.selectExpr(
        "row.*", "position AS capture_no", "group_size AS n_captures"
    )


def write_index(index: DataFrame, folder: str) -> None:
    """Write an index as CDXJ files that are globally sorted when read in path order."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_time = F.timestamp_add("SECOND", F.unix_seconds("captured_at"), epoch).cast(
        "string"
    )
    metadata = F.struct(
        "url", "record_type", "payload_digest", "archive", "offset", "length"
    )
    line = F.concat_ws(
        " ", "url_key", F.translate(utc_time, "-: ", ""), F.to_json(metadata)
    )
    lines_df = index.select(F.lpad("part", 6, "0").alias("part"), "place", line)
    sorted_df = lines_df.repartition("part").sortWithinPartitions("part", "place")
    sorted_df.drop("place").write.partitionBy("part").text(folder)


def loser_tree_merge(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs of non-None items, with one comparison per item per tree level.

    Each internal node stores the run that lost its comparison. When the winning run advances, its
    next item is compared only with the losers on the path from its leaf to the root.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)

    def compare_heads(left: int, right: int) -> tuple[int, int]:
        if heads[left] is None or (
            heads[right] is not None and heads[right] < heads[left]
        ):
            return right, left
        return left, right

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )
    winner = winners[1] if num_runs else None
    while winner is not None and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = num_runs + winner
        while node := node // 2:
            winner, losers[node] = compare_heads(winner, losers[node])


def _sort_key() -> Column:
    """Encode ``SORT_COLUMNS`` as an order-preserving binary key, with nulls first."""
    micros = F.unix_micros("captured_at").bitwiseXOR(-(2**63))
    fields = {name: F.col(name) for name in SORT_COLUMNS}
    fields |= {
        "captured_at": F.lpad(F.hex(micros), 16, "0"),
        "offset": F.lpad("offset", 19, "0"),
    }
    return F.concat_ws("\0", *[F.coalesce(f, F.lit("")) for f in fields.values()]).cast(
        "binary"
    )


def _sample_partition_bounds(df: DataFrame, captures_per_part: int) -> list[bytes]:
    """Range-partition a sample of keys and return the lower bound of each range but the first."""
    num_rows = df.count()
    parallelism = get_parallelism(df.sparkSession)
    num_partitions = min(
        max(math.ceil(num_rows / captures_per_part), parallelism), MAX_PARTITIONS
    )
    sample_interval = max(num_rows // (num_partitions * _SAMPLES_PER_PARTITION), 1)
    sample_df = df.select("key").where(
        F.pmod(F.xxhash64("key"), F.lit(sample_interval)) == 0
    )
    ranges = sample_df.repartitionByRange(num_partitions, "key").groupBy(
        F.spark_partition_id()
    )
    return sorted(
        bytes(row.key) for row in ranges.agg(F.min("key").alias("key")).collect()
    )[1:]


def _partition_sorted_runs(
    batches: Iterator[pa.RecordBatch], splitters: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Split each batch, which is a sorted run, into one row per partition it overlaps."""
    for batch in batches:
        partition_ids = [
            bisect_right(splitters.value, key) for key in batch["key"].to_pylist()
        ]
        unique_ids, counts = np.unique(partition_ids, return_counts=True)
        yield pa.record_batch(
            {"part": unique_ids, "run": to_list_array(batch.to_struct_array(), counts)}
        )


def _merge_sorted_runs(runs: pa.Table) -> pa.Table:
    run_array = runs["run"].combine_chunks()
    entries = run_array.values
    offsets = run_array.offsets.to_pylist()
    keys = entries.field("key").to_pylist()
    indexed_runs = [
        zip(keys[start:stop], range(start, stop)) for start, stop in pairwise(offsets)
    ]
    order = [idx for _, idx in loser_tree_merge(indexed_runs)]
    partition_ids = np.full(len(order), runs["part"][0].as_py())
    positions = np.arange(len(order))
    return pa.table(
        {
            "row": entries.field("row").take(order),
            "part": partition_ids,
            "place": positions,
        }
    )
