"""WARC archive and index tests. All pages and URLs are synthetic; some are malformed on purpose."""

import base64
import gzip
import hashlib
import random
import time
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from lotworth.llm import jobs, warc
from lotworth.llm.capture_index import (
    add_capture_history,
    loser_tree_merge,
    build_capture_index,
    url_key,
    write_index,
)
from lotworth.llm.warc import (
    NO_URL,
    list_archives,
    read_archives,
    restore_pages,
    write_archives,
)
from lotworth.sources.tables import create_small_df
from tests.llm.corpora import random_text, with_clashing_columns

SCHEMA = "page_id long, url string, html string"
EDGE_CASE_PAGES = [
    (5, "http://a.example/", "<p>é</p>"),
    (2, "http://b.example/", "<p>é</p>"),
    (3, None, None),
    (4, "http://c.example/\r\nWARC-Type: revisit é", ""),
    (6, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"),
    (None, "http://d.example/", "no id"),
    *[(7, "http://e.example/", "twice")] * 2,
    (8, "http://f.example/", random_text(random.Random(0), 300_000)),
]


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


@pytest.fixture(scope="module")
def odd_records(spark, tmp_path_factory):
    pages = with_clashing_columns(create_small_df(spark, EDGE_CASE_PAGES, SCHEMA))
    output_dir = str(tmp_path_factory.mktemp("pages") / "with space")
    manifest = write_archives(pages, output_dir, max_archive_bytes=700)
    assert set(list_archives(spark, output_dir).collect()) == set(
        manifest.select("archive").collect()
    )
    return read_archives(manifest, with_payloads=True)


def test_edge_case_pages_round_trip(odd_records):
    urls = {3: NO_URL, 4: "http://c.example/%0D%0AWARC-Type:%20revisit%20%C3%A9"}
    expected = [(i, urls.get(i, url), html or "") for i, url, html in EDGE_CASE_PAGES]
    assert Counter(restore_pages(odd_records).collect()) == Counter(expected)


def test_restore_spreads_skewed_revisits_across_partitions(
    spark, tmp_path, as_if_large
):
    rows = [(i, f"http://a.example/{i}", "<p>Not found</p>") for i in range(600)]
    manifest = write_archives(create_small_df(spark, rows, SCHEMA), str(tmp_path))
    restored = restore_pages(read_archives(manifest, with_payloads=True))
    actual = restored.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row[:3] for row in actual) == rows
    assert max(Counter(row.task for row in actual).values()) < 0.6 * len(rows)


def test_orphaned_revisit_has_null_html(odd_records):
    restored = restore_pages(odd_records.filter("record_type = 'revisit'")).collect()
    assert {row.page_id: row.html for row in restored} == {4: None, 5: None}


def test_revisit_references_response_and_is_readable_by_offset(odd_records):
    records = {row.page_id: row for row in odd_records.collect()}
    revisits = {
        i: row.refers_to for i, row in records.items() if row.record_type == "revisit"
    }
    assert revisits == {5: 2, 4: 3}
    revisit = records[5]
    assert (revisit.payload_bytes, revisit.payload_digest) == (
        9,
        sha1("<p>é</p>".encode()),
    )
    archive_bytes = Path(revisit.archive.removeprefix("file:")).read_bytes()
    text = gzip.decompress(archive_bytes[revisit.offset :][: revisit.length]).decode()
    assert text.startswith("WARC/1.1\r\nWARC-Type: revisit\r\n")
    assert f"\r\nWARC-Refers-To: {records[2].record_id}\r\n" in text
    assert text.endswith("Content-Length: 9\r\n\r\n\r\n\r\n")


def test_write_task_retry_does_not_duplicate_records(spark, tmp_path, monkeypatch):
    build_record = warc._record

    def fail_on_first_attempt(capture, payload, original):
        if capture["page_id"] == 40 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("This failure is made up for the test")
        return build_record(capture, payload, original)

    monkeypatch.setattr(warc, "_record", fail_on_first_attempt)
    pages = create_small_df(spark, [(i, "u", str(i)) for i in range(60)], SCHEMA)
    write_archives(pages, str(tmp_path), max_archive_bytes=2000)
    records = read_archives(list_archives(spark, str(tmp_path))).collect()
    assert sorted(row.page_id for row in records) == list(range(60))


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = create_small_df(
        spark, [(i, "u", "ab" if i < 2 else "abc") for i in range(4)], SCHEMA
    )
    records = read_archives(
        write_archives(pages, str(tmp_path), min_revisit_bytes=3)
    ).collect()
    assert {row.page_id: row.refers_to for row in records} == {
        0: None,
        1: None,
        2: None,
        3: 2,
    }


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda data: data[:-5], "ends within"),
        (
            lambda data: gzip.compress(gzip.decompress(data).replace(b"<p>", b"<b>")),
            "its digest",
        ),
    ],
)
def test_corrupt_archive_raises(spark, odd_records, tmp_path, damage, message):
    response = odd_records.filter("page_id = 2").first()
    archive_bytes = Path(response.archive.removeprefix("file:")).read_bytes()
    (tmp_path / "a.warc.gz").write_bytes(
        damage(archive_bytes[response.offset :][: response.length])
    )
    with pytest.raises(PythonException, match=message):
        read_archives(list_archives(spark, str(tmp_path))).collect()


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted)))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(item for run in runs for item in run)


def test_url_key_canonicalizes_urls(spark):
    expected = {
        "https://WWW.Example.com:443/A?y=2&x=1#top": "com,example)/a?x=1&y=2",
        "http://me@blog.example.com:8080": "com,example,blog:8080)/",
        "example.org/a@b/": "org,example)/a@b/",
        None: ")/",
    }
    urls = create_small_df(spark, [(url,) for url in expected], "url string")
    assert dict(urls.select("url", url_key(F.col("url"))).collect()) == expected


def test_index_is_sorted_and_hot_url_spans_partitions(spark, tmp_path, as_if_large):
    rows = [
        (i, f"http://site{i % 50 if i % 2 else 0}.example/", str(i % 7))
        for i in range(1200)
    ]
    epoch_seconds = {i: i * 7919 % 1000 - 500 for i in range(1200)}
    captured_at = F.timestamp_seconds(F.col("page_id") * 7919 % 1000 - 500)
    manifest = write_archives(
        create_small_df(spark, rows, SCHEMA), str(tmp_path), captured_at
    )
    index = add_capture_history(
        build_capture_index(read_archives(manifest), captures_per_part=100)
    )
    entries = sorted(index.collect(), key=lambda row: (row.part, row.place))
    keys = [(row.url_key, epoch_seconds[row.page_id], row.record_id) for row in entries]
    assert len(keys) == 1200
    assert keys == sorted(keys)
    assert max(Counter(row.part for row in entries).values()) < 200
    hot_url_history = [
        (row.capture_no, row.n_captures)
        for row in entries
        if row.url_key == "example,site0)/"
    ]
    assert hot_url_history == [(capture_no, 600) for capture_no in range(600)]

    write_index(index, str(tmp_path / "index"))
    files = sorted(tmp_path.glob("index/part=*/part-*"))
    lines = [
        line.split(" ")[:2] for file in files for line in file.read_text().splitlines()
    ]
    assert lines == [
        [key, time.strftime("%Y%m%d%H%M%S", time.gmtime(ts))] for key, ts, _ in keys
    ]


def test_empty_table(spark, tmp_path):
    create_small_df(spark, [], SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert jobs.archive_pages(spark, str(tmp_path)).collect() == []


def test_job_matches_brute_force(spark, sample):
    first_id_by_payload, expected = {}, set()
    for page in pq.read_table(f"{sample}/pages.parquet").sort_by("page_id").to_pylist():
        page_id = page["page_id"]
        payload = (page["html"] or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.add((page_id, len(payload), sha1(payload), *type_and_ref))
    assert {row[:5] for row in jobs.archive_pages(spark, sample).collect()} == expected
