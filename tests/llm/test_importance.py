import math
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from lotworth.llm import jobs
from lotworth.llm.importance import ImportanceModel, resample
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_text,
    with_clashing_columns,
    split_words,
)


@pytest.fixture(scope="module")
def coins(spark):
    """Return a raw corpus with 10% "heads" and a model fitted to a target corpus with 50%."""
    raw_df = create_documents_df(
        spark, [(i, "tails" if i % 10 else "heads") for i in range(20_000)]
    )
    target_df = create_documents_df(
        spark, [(i, "tails" if i % 2 else "heads") for i in range(1000)]
    )
    return raw_df, ImportanceModel.fit(target_df, raw_df, smoothing=1e-9)


def test_weights_are_likelihood_ratios_and_sample_matches_target_distribution(coins):
    rows = resample(*coins, k=400).collect()
    assert {round(math.exp(row.log_weight), 4) for row in rows} == {
        5.0,
        round(5 / 9, 4),
    }
    assert sorted(row.draw for row in rows) == list(range(1, 20_001))
    sampled_ids = [row.doc_id for row in rows if row.kept]
    assert len(sampled_ids) == 400
    assert sum(doc_id % 10 == 0 for doc_id in sampled_ids) == pytest.approx(200, abs=35)


def test_sampling_depends_on_seed_not_partitioning(coins, as_if_large):
    raw_df, model = coins

    def collect_sample(docs, seed):
        return set(resample(docs, model, 100, seed).filter("kept").collect())

    assert (
        collect_sample(raw_df, 0)
        == collect_sample(raw_df.repartition(2), 0)
        != collect_sample(raw_df, 1)
    )


def test_edge_case_rows(spark):
    long_text = random_text(random.Random(0), 200_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(50, "twice")] * 2,
        (51, long_text),
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    actual = resample(docs, ImportanceModel.fit(docs, docs), k=100).collect()
    expected = [
        (i, 0.0 if split_words(text) else None, bool(split_words(text)))
        for i, text in rows
    ]
    assert Counter((row.doc_id, row.log_weight, row.kept) for row in actual) == Counter(
        expected
    )


def test_empty_inputs(spark):
    empty_df = create_documents_df(spark, [])
    model = ImportanceModel.fit(empty_df, empty_df)
    assert not model.log_ratios.any()
    assert resample(empty_df, model, k=5).collect() == []


def test_job_limits_target_sample_size_and_scores_all_documents(
    spark, sample, monkeypatch
):
    original_fit, row_counts = ImportanceModel.fit, []

    def fit_spy(target, raw):
        row_counts.extend([target.count(), raw.count()])
        return original_fit(target, raw)

    monkeypatch.setattr(ImportanceModel, "fit", fit_spy)
    result_df = jobs.resample_by_importance(spark, sample, max_target_docs=30)
    num_docs = pq.read_metadata(f"{sample}/documents.parquet").num_rows
    assert [*row_counts, result_df.count()] == [30, num_docs, num_docs]


def test_job_separates_held_out_documents_by_quality(spark, sample, tmp_path):
    labels = pq.read_table(f"{sample}/labels.parquet")
    pq.write_table(
        labels.take(list(range(0, len(labels), 2))), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    is_sampled = {
        row.doc_id: row.kept
        for row in jobs.resample_by_importance(spark, tmp_path).collect()
    }
    held_out = labels.to_pylist()[1::2]
    good, bad = (
        [is_sampled[r["doc_id"]] for r in held_out if r["quality"] == q] for q in (1, 0)
    )
    assert sum(good) / len(good) > 0.9
    assert sum(bad) / len(bad) < 0.35
