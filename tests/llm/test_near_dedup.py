import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lotworth.llm import jobs, near_dedup
from lotworth.llm.components import connected_components
from lotworth.llm.minhash import MinHash
from lotworth.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from lotworth.sources.storage import ScratchFolder
from lotworth.sources.tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    create_documents_df,
    random_text,
    with_clashing_columns,
    replace_random_words,
    split_words,
)


def deduplicate_brute_force(rows, shingle_size):
    shingles = {}
    for doc_id, text in rows:
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            " ".join(words[start : start + shingle_size]) for start in starts
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if left and 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right)):
            if 9 * len(left & right) >= 4 * (len(left) + len(right)):
                groups.update(
                    dict.fromkeys(merged := groups[left_id] | groups[right_id], merged)
                )
    return {
        (i, len(shingles[i]), min(groups[i]), i == min(groups[i])) for i in shingles
    }


def test_matches_brute_force_on_chains_large_clusters_and_borderline_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "_TILE_DOCS", 16)
    monkeypatch.setattr(near_dedup, "_TILE_BYTES", 10_000)
    monkeypatch.setattr(near_dedup, "_PIVOT_GROWTH", 16)
    rng = random.Random(5)
    cluster_text = random_text(rng, 100)
    chain_words = random_text(rng, 200).split()
    prefix = random_text(rng, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        "a b",
        "a\nB",
        *[cluster_text] * 50,
    ]
    texts += [
        replace_random_words(rng, cluster_text, rng.randint(1, 3)) for _ in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 70, 10)]
    texts += [f"{prefix} {random_text(rng, rng.randint(3, 8))}" for _ in range(60)]
    for num_extra_words in (10, 11):
        texts += [
            base := random_text(rng, 44),
            f"{base} {random_text(rng, num_extra_words)}",
        ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -7))
    assert set(
        near_duplicate_groups(create_documents_df(spark, rows)).collect()
    ) == deduplicate_brute_force(rows, 5)


@pytest.mark.parametrize(("common", "least", "most"), [(80, 0.95, 1), (50, 0, 0.002)])
def test_lsh_banding_and_pruning_respect_miss_probability(common, least, most):
    minhash = MinHash(shingle_words=1, miss_probability=0.05)
    num_pairs = 1000
    word_ranges = range(50 + common // 2), range(50 - common // 2, 100)
    texts = [
        " ".join(f"{pair}.{n}" for n in word_ids)
        for word_ids in word_ranges
        for pair in range(num_pairs)
    ]
    signatures = minhash.sign(pa.array(texts))
    bands = np.array(signatures.field("bands").to_pylist())
    sketches = np.array(
        [list(sketch) for sketch in signatures.field("sketch").to_pylist()]
    )
    candidates = np.flatnonzero((bands[:num_pairs] == bands[num_pairs:]).any(axis=1))
    retained, _ = minhash.survivors(sketches, candidates, candidates + num_pairs)
    assert least <= len(retained) / num_pairs <= most


def test_edge_case_rows_deduplicate_to_one_row_per_group(spark):
    long_text = random_text(random.Random(1), 150_000)
    expected = [
        (None, "same"),
        (1, None),
        (2, None),
        (3, ""),
        (4, "same"),
        (6, long_text),
        (8, "a"),
    ]
    duplicates = [
        (None, "same"),
        (4, "same"),
        (5, "SAME"),
        (7, f"{long_text} more"),
        (8, "b"),
        (9, "b"),
    ]
    docs = with_clashing_columns(create_documents_df(spark, expected + duplicates))
    actual = drop_near_duplicates(docs).collect()
    assert Counter(row[:2] for row in actual) == Counter(expected)
    assert_clashing_columns_survive(actual)


def test_shared_doc_id_merges_groups(spark):
    rows = [(1, "a"), (2, "b"), (3, "a"), (3, "b"), (3, None), (None, "a")]
    actual = near_duplicate_groups(create_documents_df(spark, rows)).collect()
    assert Counter(
        (row.doc_id, row.component_id, row.kept) for row in actual
    ) == Counter(
        [(1, 1, True), (2, 1, False), *[(3, 1, False)] * 3, (None, None, True)]
    )


def test_empty_input(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_connected_components_on_long_shuffled_path(spark):
    path = random.Random(2).sample(range(40), 40)
    edges = create_small_df(
        spark, [*zip(path, path[1:]), (50, 50), (61, 60)], "a long, b long"
    )
    with ScratchFolder(spark) as scratch:
        roots = dict(connected_components(edges, scratch).collect())
    assert roots == {61: 60} | dict.fromkeys(range(1, 40), 0)


def test_job_matches_brute_force(spark, sample):
    docs = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    expected = deduplicate_brute_force(zip(docs["doc_id"], docs["text"]), 2)
    assert set(jobs.group_near_duplicates(spark, sample).collect()) == expected
