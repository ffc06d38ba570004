import random
from collections import Counter
from itertools import groupby

import pytest

from lotworth.llm import jobs, jobs_sql
from lotworth.llm.substring_dedup import dedup_substrings
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    create_documents_df,
    random_text,
    run_sql,
    with_clashing_columns,
    split_words,
)


def deduplicate_brute_force(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        retained_words = [
            word for index, word in enumerate(words) if index not in removed
        ]
        results[doc_id] = (
            retained_words,
            len(words),
            len(removed),
            [(span[0], len(span)) for span in spans],
        )
    return results


@pytest.mark.parametrize(("window", "partitions"), [(20, 8), (7, 2)])
def test_matches_brute_force_at_every_length_and_alignment(spark, window, partitions):
    rng = random.Random(window)
    boilerplate = random_text(rng, window - 1)
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 50,
        "a b c " * 30,
        " ".join(rng.choices("ab", k=3000)),
    ]
    for length in range(window - 2, window + 3):
        for shift in range(window):
            passage = random_text(rng, length)
            texts += [
                f"{random_text(rng, offset)} {passage}\n{random_text(rng, 2)}"
                for offset in (shift, 3)
            ]
    texts += [
        f"{random_text(rng, i % 11)} {boilerplate} {rng.choice('abcdefgh')}"
        for i in range(100)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    actual = dedup_substrings(
        create_documents_df(spark, rows, partitions), window
    ).collect()
    assert {
        r.doc_id: (split_words(r.text), *r[2:]) for r in actual
    } == deduplicate_brute_force(rows, window)


def test_edge_case_rows(spark):
    long_text = " ".join(map(str, range(200_000)))
    cases = [
        ((None, "a b c d"), "a b c d"),
        ((1, None), None),
        ((2, " \n"), " \n"),
        *[((3, " x\ta b\nc d  y e f g\n"), " x\ty e f g\n")] * 2,
        ((3, "b c d"), ""),
        ((4, long_text), long_text),
        ((5, f"new {long_text} e f g"), "new "),
    ]
    docs = with_clashing_columns(create_documents_df(spark, [row for row, _ in cases]))
    actual = dedup_substrings(docs, window=3).collect()
    assert Counter(row[:2] for row in actual) == Counter(
        (row[0], text) for row, text in cases
    )
    assert_clashing_columns_survive(actual, replaced=["n_words"])


def test_empty_input(spark):
    assert dedup_substrings(create_documents_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, sample):
    expected = run_sql(sample, jobs_sql.WORDS_OUTSIDE_REPEATED_WINDOWS)
    result_df = jobs.remove_repeated_passages(spark, sample)
    assert_same_rows(result_df.select(expected.column_names), expected)
