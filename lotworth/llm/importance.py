"""Select documents similar to a target distribution using importance resampling.

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's
weight is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and
taking the top k samples k documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotworth.llm.frames import uniform
from lotworth.llm.words import (
    SPLIT_KEEP_PUNCTUATION,
    TokenizedTexts,
    chunk_batches,
    iter_chunk_slices,
    to_utf8_bytes,
)
from lotworth.operators.ranking import running_totals
from lotworth.sources.storage import ScratchFolder

DEFAULT_BUCKETS = 1 << 14


@dataclass(frozen=True)
class ImportanceModel:
    """Target-to-raw log probability ratios, one per n-gram hash bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        target: DataFrame,
        raw: DataFrame,
        buckets: int = DEFAULT_BUCKETS,
        smoothing: float = 10.0,
    ) -> ImportanceModel:
        """Fit on the ``text`` column of both DataFrames, collecting one n-gram count per bucket.

        Each bucket gets a pseudocount of ``smoothing`` in the target and a proportional one in the
        raw corpus, so sparse buckets have a ratio near 1. If either input has no words, all
        ratios are 1.
        """
        target_counts = _count_ngrams_by_bucket(target, buckets)
        raw_counts = _count_ngrams_by_bucket(raw, buckets)
        if not target_counts.any() or not raw_counts.any():
            return cls(np.zeros(buckets))
        expected_counts = raw_counts * (target_counts.sum() / raw_counts.sum())
        return cls(np.log((target_counts + smoothing) / (expected_counts + smoothing)))

    def log_weight(self, text: Column | str) -> Column:
        """Return the log importance weight of a text, or null if it is null or has no words."""

        @F.arrow_udf("double")
        def compute_log_weights(texts: pa.Array) -> pa.Array:
            weights = np.full(len(texts), np.nan)
            for chunk in iter_chunk_slices(texts):
                words = TokenizedTexts(
                    to_utf8_bytes(texts[chunk]), SPLIT_KEEP_PUNCTUATION
                )
                text_indices, bucket_ids = _hash_ngram_features(
                    words, len(self.log_ratios)
                )
                sums = np.bincount(
                    text_indices, self.log_ratios[bucket_ids], len(words.counts)
                )
                weights[chunk] = np.where(words.counts > 0, sums, np.nan)
            return pa.array(weights, mask=np.isnan(weights))

        return compute_log_weights(text)


def resample(
    docs: DataFrame, model: ImportanceModel, k: int, seed: int = 0
) -> DataFrame:
    """Sample ``k`` documents, returning ``doc_id``, ``log_weight``, ``draw`` and ``kept`` per row.

    ``draw`` is the row's 1-based sampling rank, so the result can be reused for any other ``k``.
    The noise is a hash of the seed, id and text, so it is independent of partitioning and retries.
    Texts are scored without a shuffle; only the id and score columns are range-sorted.

    Texts without words rank last and are never kept. Ids may be null or duplicated; identical rows
    get consecutive ranks. If ``k`` exceeds the document count, all documents with words are kept.
    Other columns are ignored, and empty input returns no rows.
    """
    gumbel_noise = -F.log(-F.log(uniform(seed, docs["doc_id"], docs["text"])))
    log_weight = model.log_weight("text")
    scores = docs.select(
        "doc_id", log_weight.alias("log_weight"), gumbel_noise.alias("noise")
    )
    sort_keys = [
        (F.col("log_weight") + F.col("noise")).desc_nulls_last(),
        "noise",
        "doc_id",
    ]
    with ScratchFolder(docs.sparkSession) as scratch:
        ranking_input = scratch.store(scores).withColumns(
            {"all": F.lit(True), "rows": F.lit(1)}
        )
        ranked = running_totals(ranking_input, "all", sort_keys, ["rows"])
    rank = F.col("running_rows")
    is_sampled = (rank <= k) & F.isnotnull("log_weight")
    return ranked.select(
        "doc_id", "log_weight", rank.alias("draw"), is_sampled.alias("kept")
    )


def _hash_ngram_features(
    words: TokenizedTexts, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of each unigram and bigram.

    Case and punctuation are preserved because they help identify low-quality text.
    """
    bigram_starts = words.starts_gram(2)
    hashes = np.concatenate([words.gram_hashes(1), words.gram_hashes(2)[bigram_starts]])
    text_indices = np.concatenate([words.owners, words.owners[bigram_starts]])
    return text_indices, ((hashes >> 32) * buckets >> 32).view(np.int64)


def _count_ngrams_by_bucket(docs: DataFrame, buckets: int) -> np.ndarray:
    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for chunk in chunk_batches(batches):
            _, bucket_ids = _hash_ngram_features(
                TokenizedTexts(to_utf8_bytes(chunk["text"]), SPLIT_KEEP_PUNCTUATION),
                buckets,
            )
            counts += np.bincount(bucket_ids, minlength=buckets)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": counts[nonempty_buckets]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition_ngrams, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts
