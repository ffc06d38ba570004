import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from lotworth.llm import jobs
from lotworth.llm.sharding import assign_shards, write_shards
from lotworth.sources.tables import create_small_df
from tests.llm.corpora import assert_clashing_columns_survive, with_clashing_columns

SCHEMA = "doc_id long, text string, source string"
SIZES = {"web": 700, "books": 210, "code": 70, None: 23}


@pytest.fixture(scope="module")
def mixture(spark):
    sources = [source for source, size in SIZES.items() for _ in range(size)]
    return create_small_df(
        spark, [(i, f"text {i}", s) for i, s in enumerate(sources)], SCHEMA
    )


@pytest.fixture(scope="module")
def sharded(mixture):
    return assign_shards(mixture, 7)


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) == set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert (
        max(map(len, slots_by_shard.values())) - min(map(len, slots_by_shard.values()))
        <= 1
    )


def test_each_shard_and_its_first_half_preserve_source_proportions(sharded):
    rows = sharded.collect()
    assert_balanced_and_contiguous(rows, 7)
    total_counts = Counter((row.shard, row.source) for row in rows)
    first_half_counts = Counter(
        (row.shard, row.source) for row in rows if row.slot < 72
    )
    for shard in range(7):
        for source, size in SIZES.items():
            assert total_counts[shard, source] == pytest.approx(size / 7, abs=2)
            assert first_half_counts[shard, source] == pytest.approx(size / 14, abs=2)


def test_shard_assignment_depends_on_seed_not_partitioning(
    mixture, sharded, as_if_large
):
    assert set(assign_shards(mixture.repartition(5), 7).collect()) == set(
        sharded.collect()
    )
    assert (
        len(set(assign_shards(mixture, 7, seed=1).collect()) & set(sharded.collect()))
        < 20
    )


def test_shards_are_written_in_slot_order(sharded, tmp_path):
    written_df = write_shards(sharded, str(tmp_path / "shards"), rows_per_file=50)
    assert set(written_df.select(sharded.columns).collect()) == set(sharded.collect())
    files = sorted((tmp_path / "shards" / "shard=3").glob("*/*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert len(files) == 3
    assert slots == list(range(len(slots)))


def test_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (None, "", "a"),
        (2, "x" * 2_000_000, "a"),
        *[(3, "twice", "b")] * 2,
    ]
    actual = assign_shards(
        with_clashing_columns(create_small_df(spark, rows, SCHEMA)), 24
    ).collect()
    assert Counter(row[:3] for row in actual) == Counter(rows)
    assert len({row.shard for row in actual}) == len(rows)
    assert {row.slot for row in actual} == {0}
    assert_clashing_columns_survive(actual, replaced=["shard", "slot"])


def test_duplicate_and_null_id_rows_get_unique_slots(spark, as_if_large):
    rows = [(7, "copy", "web")] * 210 + [(None, f"text {i}", "web") for i in range(140)]
    docs = create_small_df(spark, rows + [(i, "own", None) for i in range(75)], SCHEMA)
    actual, repartitioned = (
        assign_shards(docs.repartition(n), 7).collect() for n in (2, 5)
    )
    assert Counter(row[:3] for row in actual) == Counter(docs.collect())
    assert Counter(actual) == Counter(repartitioned)
    assert_balanced_and_contiguous(actual, 7)
    assert {row.shard for row in actual if row.text == "copy"} == set(range(7))


def test_empty_input(spark):
    assert assign_shards(create_small_df(spark, [], SCHEMA), 3).collect() == []


def test_job_assigns_every_document_to_a_shard(spark, sample):
    rows = jobs.interleave_shards(spark, sample).collect()
    assert_balanced_and_contiguous(rows, 24)
    docs = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    bytes_by_id = {doc["doc_id"]: (doc["text"] or "").encode() for doc in docs}
    assert {row[:3] for row in rows} == {
        (i, len(b) + 8, zlib.crc32(b)) for i, b in bytes_by_id.items()
    }
