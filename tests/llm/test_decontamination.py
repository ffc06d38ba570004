import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from lotworth.llm import jobs
from lotworth.llm.decontamination import (
    MatchSettings,
    drop_contaminated,
    find_contamination,
    weighted_jaccard_similarity,
)
from lotworth.llm.simhash import HammingIndex, fingerprints, window_fingerprints
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    create_documents_df,
    get_executed_plan,
    random_text,
    with_clashing_columns,
    replace_random_words,
)


def create_benchmark_df(spark, rows):
    return create_documents_df(spark, rows, 1).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(30)] * 2
    bit_flips = [rng.sample(range(64), rng.randint(0, radius + 2)) for _ in range(3000)]
    queries = [
        rng.choice(indexed) ^ sum(1 << bit for bit in bits) for bits in bit_flips
    ]
    index = HammingIndex(np.array(indexed, np.uint64), radius)
    assert index.search(np.array(queries, np.uint64)) == {
        (i, j)
        for i, query in enumerate(queries)
        for j, fingerprint in enumerate(indexed)
        if (query ^ fingerprint).bit_count() <= radius
    }


@pytest.mark.parametrize("sizes", [[1, 14, 255], [300, 9000]])
def test_sliding_window_fingerprints_match_direct_computation(sizes):
    hashes = np.random.default_rng(0).integers(0, 2**64, 4200, np.uint64)
    actual = {size: [] for size in sizes}
    for size, offset, values in window_fingerprints(hashes, sizes):
        assert offset == len(actual[size])
        actual[size].extend(values)
    for size in sizes:
        assert actual[size] == list(
            fingerprints(hashes, np.arange(len(hashes) - size + 1), size)
        )


def test_similarity_weights_shingles_by_length_and_count():
    assert (
        weighted_jaccard_similarity(b"a a long b".split(), b"a long cc".split(), 1)
        == 5 / 9
    )


@pytest.mark.parametrize(
    ("matching", "max_index_bytes"),
    [(MatchSettings(), 200_000), (MatchSettings(size_bits=32), 1 << 26)],
)
def test_detects_injected_benchmark_items_without_false_positives(
    spark, matching, max_index_bytes
):
    rng = random.Random(0)
    items = [random_text(rng, length) for length in [*range(5, 70), 400]]
    variants = {
        "alone": lambda item: item,
        "inside": lambda item: f"{random_text(rng, 9)}\n{item} {random_text(rng, 30)}",
        "restyled": lambda item: "“" + item.upper().replace(" ", ",\n") + "”",
        "edited": lambda item: f"{random_text(rng, 9)} {replace_random_words(rng, item, 1)} go on",
        "part": lambda item: f"see {' '.join(item.split()[4:17])} {random_text(rng, 70)}",
        "phrase": lambda item: f"see {' '.join(item.split()[4:10])} {random_text(rng, 70)}",
        "clean": lambda item: random_text(rng, 200),
    }
    rows = [
        (name, i, make_text(item))
        for name, make_text in variants.items()
        for i, item in enumerate(items)
    ]
    docs = spark.createDataFrame(rows, "form string, item long, text string").coalesce(
        2
    )
    benchmark = create_benchmark_df(spark, list(enumerate(items)))
    actual = find_contamination(docs, benchmark, matching, max_index_bytes).collect()
    for row in actual:
        if row.form in ("alone", "inside", "restyled"):
            start = 9 if row.form == "inside" else 0
            assert row.matches == [(row.item, start, len(items[row.item].split()), 1.0)]
        elif row.form == "part" and row.item >= 15:
            assert row.matches == [(row.item, 1, 13, 1.0)]
        elif row.form in ("phrase", "clean"):
            assert row.matches == []
    edited = [row.matches for row in actual if row.form == "edited" and row.item >= 20]
    assert sum(
        any(match.words > 13 for match in matches) for matches in edited
    ) >= 0.9 * len(edited)


def find_best_match_brute_force(text, item, matching):
    """Return (start, word count, similarity) for the best-matching passage, or None."""
    doc_words = text.encode().split()
    item_words = item.encode().split()
    length = matching.excerpt_words
    excerpts = (
        [item_words[i : i + length] for i in range(len(item_words) - length + 1)]
        if length
        else []
    )
    candidates = (
        (
            start,
            len(span),
            weighted_jaccard_similarity(
                span, doc_words[start:][: len(span)], matching.shingle_words
            ),
        )
        for start in range(len(doc_words))
        for span in [*excerpts[:1], item_words, *excerpts[1:]]
    )
    matches = (match for match in candidates if match[2] >= matching.min_similarity)
    return max(matches, key=lambda match: match[1] * match[2], default=None)


def collect_matches(spark, texts, items, matching=MatchSettings()):
    docs = create_documents_df(spark, list(enumerate(texts)), 1)
    result_df = find_contamination(
        docs, create_benchmark_df(spark, list(enumerate(items))), matching
    )
    return [
        [tuple(match) for match in row.matches] for row in sorted(result_df.collect())
    ]


@pytest.mark.parametrize(
    "matching", [MatchSettings(), MatchSettings(excerpt_words=None)]
)
def test_matches_brute_force_with_evenly_spaced_edits(spark, matching):
    rng = random.Random(2)
    items = [random_text(rng, length) for length in [*range(5, 30), 40, 59]]
    rows = []
    # Synthetic edits: substitute, delete or insert after every n-th word.
    for (item_id, item), step, edit in product(
        enumerate(items), (9, 12), ("x", "", "{} x")
    ):
        words = item.split()
        words[4::step] = map(edit.format, words[4::step])
        rows.append((item_id, " ".join(words)))
        rows.append(
            (item_id, " ".join([random_text(rng, 3), *words, random_text(rng, 3)]))
        )
    best_matches = [
        (item_id, find_best_match_brute_force(text, items[item_id], matching))
        for item_id, text in rows
    ]
    expected = [[(item_id, *match)] if match else [] for item_id, match in best_matches]
    assert 100 < sum(map(len, expected)) < len(rows)
    assert (
        collect_matches(spark, [text for _, text in rows], items, matching) == expected
    )


@pytest.mark.parametrize(
    ("shingle_words", "min_similarity"), [(1, 0.9), (2, 0.7), (3, 0.4)]
)
def test_matches_brute_force_with_small_vocabulary(
    spark, shingle_words, min_similarity
):
    rng = random.Random(3)
    matching = MatchSettings(shingle_words, min_similarity)
    items, texts = (
        [" ".join(rng.choices(["a", "bb", "c" * 9], k=length)) for length in lengths]
        for lengths in (range(5, 21, 3), range(40))
    )
    best_matches = [
        [find_best_match_brute_force(text, item, matching) for item in items]
        for text in texts
    ]
    expected = [
        [(item_id, *match) for item_id, match in enumerate(row) if match]
        for row in best_matches
    ]
    assert any(expected)
    assert collect_matches(spark, texts, items, matching) == expected


def test_long_edited_item_matches_at_full_length(spark):
    rng = random.Random(4)
    item = random_text(rng, 3000)
    edited = replace_random_words(rng, item, 240)
    similarity = weighted_jaccard_similarity(
        item.encode().split(), edited.encode().split(), 2
    )
    [[match]] = collect_matches(
        spark, [f"{random_text(rng, 50)} {edited} {random_text(rng, 50)}"], [item]
    )
    assert match[2] == 3000 and match[3] >= similarity >= 0.7


def test_items_with_few_words_require_exact_match_and_minimum_length(spark):
    # The benchmark questions and the documents that quote them are synthetic.
    items = [
        "Define mitochondrial phosphorylation.",
        "小明有三个苹果，吃了一个，还剩几个？",
        "日本で一番高い山は何ですか",
        "甲有五本书，乙有三本，丙有两本，丁有一本，一共有几本",
        "Who won?",
        "你好",
        "Which river flows through Paris",
    ]
    expected = {
        "Task 1: DEFINE mitochondrial\nphosphorylation, briefly": [(0, 2, 3, 1.0)],
        items[1]: [(1, 0, 3, 1.0)],
        "作业：老师问小明有三个苹果, 吃了一个, 还剩\n几个呢": [(1, 1, 3, 1.0)],
        "先生は日本で一番高い山は何ですかと聞いた": [(2, 0, 1, 1.0)],
        f"已知{items[3]}书": [(3, 0, 5, 1.0)],
        "请翻译Which river flows through Paris这句话": [(6, 0, 5, 1.0)],
        "redefine mitochondrial phosphorylation": [],
        "define mitochondrial phosphorylations": [],
        "小明有三个苹果，很高兴。": [],
        "日本で一番高い": [],
        "山は何ですか": [],
        "Who won? 你好": [],
        **{text: [] for text in EDGE_CASE_TEXTS},
    }
    assert collect_matches(spark, expected, items) == list(expected.values())
    assert collect_matches(spark, [None, ""], items) == [[], []]
    assert collect_matches(spark, items[2:3], items[2:3]) == [[(0, 0, 1, 1.0)]]


def test_edge_case_rows(spark):
    rng = random.Random(1)
    item = random_text(rng, 16)
    long_text = random_text(rng, 200_000)
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "two words")] * 2,
        (20, long_text),
    ]
    clean_rows += [(21, " ".join(item.split()[:8])), (22, " ".join(item.split()[8:]))]
    contaminated_rows = [(None, item), *[(30, f"{long_text} {item}")] * 2]
    docs = with_clashing_columns(
        create_documents_df(spark, clean_rows + contaminated_rows, 1)
    )
    benchmark = create_benchmark_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (20, "two words"), *[(None, item)] * 2]
    )
    actual = drop_contaminated(docs, with_clashing_columns(benchmark)).collect()
    assert Counter(row[:2] for row in actual) == Counter(clean_rows)
    assert_clashing_columns_survive(actual)


def test_empty_inputs(spark):
    rows = [(1, "a b c d e f")]
    assert (
        drop_contaminated(
            create_documents_df(spark, rows), create_benchmark_df(spark, [])
        ).collect()
        == rows
    )
    assert (
        drop_contaminated(
            create_documents_df(spark, []), create_benchmark_df(spark, rows)
        ).collect()
        == []
    )


def test_job_matches_exact_ngram_overlap_without_shuffle(spark, sample):
    def extract_ngrams(row):
        words = re.findall(r"[^\W_]+", row["text"].lower())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    docs, items = (
        pq.read_table(f"{sample}/{t}.parquet") for t in ("documents", "benchmark")
    )
    doc_ngrams = {doc["doc_id"]: extract_ngrams(doc) for doc in docs.to_pylist()}
    item_ngrams = {item["item_id"]: extract_ngrams(item) for item in items.to_pylist()}
    expected = {
        (doc, item)
        for doc in doc_ngrams
        for item in item_ngrams
        if doc_ngrams[doc] & item_ngrams[item]
    }
    result_df = jobs.flag_benchmark_leaks(spark, sample)
    assert "Exchange" not in get_executed_plan(result_df)
    assert get_executed_plan(result_df).count("benchmark_matches") == 1
    assert {
        (row.doc_id, item) for row in result_df.collect() for item in row.item_ids
    } == expected
