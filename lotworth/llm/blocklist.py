"""Fit a blocklist for the ``BLOCKED_WORDS`` quality rule when a labelled corpus lacks one."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotworth.llm.tables import has_corpus_table, read_corpus_table, sample_labels


def count_blocked_words(text: Column, blocklist: Collection[str]) -> Column:
    """Count case-insensitive blocklist matches, treating each run of letters as a word."""
    if not blocklist:
        return F.lit(0)
    blocked_words = sorted({word.lower() for word in blocklist})
    return F.size(F.filter(_extract_words(text), lambda word: word.isin(blocked_words)))


def fit_blocklist(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 20_000,
    max_words: int = 5000,
    min_toxic_docs: int = 5,
    min_precision: float = 0.9,
    max_false_positive_rate: float = 0.001,
) -> list[str]:
    """Return words that predict ``toxic == 1``, in descending order of toxic document frequency.

    Uses at most ``max_labels`` labels and returns at most ``max_words`` words. Each word must
    appear in at least ``min_toxic_docs`` toxic documents with a precision of at least
    ``min_precision``. The fraction of non-toxic documents containing it must not exceed
    ``max_false_positive_rate``, so a heavily duplicated toxic text cannot add common words.

    Labels with a null id, a null ``toxic`` value or no matching document are ignored, and
    duplicate labels count once. Null texts contribute no words. Other columns are ignored, and
    empty input returns an empty list.
    """
    valid_labels_df = labels.select(
        "doc_id", (F.col("toxic") == 1).alias("toxic")
    ).dropna()
    sampled_labels_df = F.broadcast(sample_labels(valid_labels_df, max_labels))
    labelled_df = docs.select("doc_id", "text").join(sampled_labels_df, "doc_id")
    n_non_toxic = labelled_df.filter(~F.col("toxic")).count()
    words_df = labelled_df.withColumn(
        "word", F.explode(F.array_distinct(_extract_words("text")))
    )
    counts_df = words_df.groupBy("word").agg(
        F.count_if("toxic").alias("in_toxic"),
        F.count_if(~F.col("toxic")).alias("in_harmless"),
    )
    toxic_count = F.col("in_toxic")
    non_toxic_count = F.col("in_harmless")
    candidates_df = counts_df.filter(
        (toxic_count >= min_toxic_docs)
        & (toxic_count >= min_precision * (toxic_count + non_toxic_count))
        & (non_toxic_count <= max_false_positive_rate * n_non_toxic)
    )
    return [
        row.word
        for row in candidates_df.orderBy(toxic_count.desc(), "word").head(max_words)
    ]


def fit_corpus_blocklist(spark: SparkSession, data_dir: str) -> list[str]:
    """Fit a blocklist on ``documents`` and ``labels``, or return [] if ``labels`` is missing."""
    if not has_corpus_table(spark, data_dir, "labels"):
        return []
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_blocklist(docs, labels)


def _extract_words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), 0)
