"""Find documents that contain a verbatim, lightly edited or partial copy of a benchmark item.

A window of each item's size slides over every document. Passages that share enough shingles with
the item become candidates and are verified by exact weighted Jaccard similarity. The benchmark is
broadcast, so the documents are never shuffled.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotworth.llm.overlap import OverlapIndex
from lotworth.llm.quotations import QuotationIndex, weighted_char_count
from lotworth.llm.simhash import HammingIndex, fingerprints, window_fingerprints
from lotworth.llm.words import (
    SPLIT_DROP_PUNCTUATION,
    TokenizedTexts,
    shingles,
    iter_chunk_slices,
    to_utf8_bytes,
)
from lotworth.sources.storage import stored

# Non-ASCII spaces and punctuation: Latin-1, general, CJK and full-width.
_UNICODE_PUNCTUATION = (
    r"[\x{80}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}"
    r"\x{ff01}-\x{ff0f}\x{ff1a}-\x{ff20}\x{ff3b}-\x{ff40}\x{ff5b}-\x{ff65}]"
)
# Estimated index memory per item and per byte of item text.
_INDEX_BYTES_PER_ITEM = 4500
_INDEX_BYTES_PER_BYTE = 16

_MATCH_FIELDS = dict.fromkeys(("item_id", "start", "words"), pa.int64()) | {
    "similarity": pa.float64()
}
_MATCHES_TYPE = pa.list_(pa.struct(_MATCH_FIELDS))
_MATCHES_DDL = "array<struct<item_id long, start long, words long, similarity double>>"


@dataclass(frozen=True)
class MatchSettings:
    """Settings for matching benchmark items against documents.

    Case and punctuation are ignored. A passage matches if its weighted Jaccard similarity with
    the item is at least ``min_similarity``. Each occurrence of a ``shingle_words``-word shingle is
    weighted by its length, which downweights runs of short common words. A passage has as many
    words as the item, or fewer at the end of a document. This search has no false negatives.

    An item whose words total at least ``min_item_chars`` characters (a CJK character counts as
    three) also matches with similarity 1 as an exact substring, ignoring whitespace, even if it
    adjoins text written without spaces. Items with fewer than ``min_item_words`` words can only
    match this way. Items below both thresholds are too short to indicate leakage and are ignored.

    A page may quote only part of an item, and line deduplication can leave such fragments behind.
    Every run of ``excerpt_words`` words in an item is therefore also searched for, using the same
    similarity rule. Set it to None to disable excerpt matching.

    Setting ``radius``, or ``excerpt_radius`` for excerpts, switches to an approximate search that
    can miss edited passages: it checks only windows whose 64-bit SimHash is within that Hamming
    distance of the item's. Items of similar length then share a window size: the shingle count is
    rounded down to ``size_bits`` significant bits, losing at most a ninth by default, and the
    item's prefix of that size is fingerprinted. Exact verification always covers the whole item.
    """

    shingle_words: int = 2
    min_similarity: float = 0.7
    radius: int | None = None
    size_bits: int = 4
    min_item_words: int = 5
    excerpt_words: int | None = 13
    excerpt_radius: int | None = None
    min_item_chars: int = 20

    def window_size(self, item_words: int) -> int:
        """Return the window size, in shingles, for an item of ``item_words`` words."""
        num_shingles = item_words - self.shingle_words + 1
        dropped_bits = max(num_shingles.bit_length() - self.size_bits, 0)
        return num_shingles >> dropped_bits << dropped_bits


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    max_index_bytes: int = 64 << 20,
) -> DataFrame:
    """Add ``matches``: the best passage in ``text`` for each ``benchmark`` item found there.

    ``benchmark`` has an integer ``item_id`` and a ``text``. Each match has ``item_id``, ``start``
    (the passage's zero-based word offset), ``words`` (the length of the matched item or excerpt)
    and ``similarity``. The best match is the earliest with the most matching words. The index size
    is estimated before broadcasting, and a benchmark that exceeds ``max_index_bytes`` is searched
    in multiple passes, with the same result.

    Each row is searched independently and in full, so ids and duplicate rows do not matter. Null
    and empty texts never match, on either side. Items with the same id, including null, count as
    one. Either input may be empty. Other columns pass through; an existing ``matches`` is replaced.
    """
    items_df = benchmark.select(F.col("item_id").cast("long"), "text")
    item_bytes = (
        F.octet_length("text").cast("long") * _INDEX_BYTES_PER_BYTE
        + _INDEX_BYTES_PER_ITEM
    )
    index_bytes = items_df.agg(F.sum(item_bytes)).first()[0] or 1
    num_shards = math.ceil(index_bytes / max_index_bytes)
    shard = F.pmod(F.xxhash64("item_id"), F.lit(num_shards))
    result_df = docs.withColumn(
        "matches", _find_benchmark_matches(items_df.filter(shard == 0), settings)
    )
    for shard_id in range(1, num_shards):
        all_matches = F.concat(
            "matches",
            _find_benchmark_matches(items_df.filter(shard == shard_id), settings),
        )
        result_df = stored(result_df).withColumn("matches", all_matches)
    return result_df.withColumn("matches", F.sort_array("matches"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the rows that match no benchmark item, unchanged."""
    nested_df = docs.select("text", F.struct("*").alias("row"))
    matches_df = find_contamination(nested_df, benchmark, settings)
    return matches_df.filter(F.size("matches") == 0).select("row.*")


def _find_benchmark_matches(items_df: DataFrame, settings: MatchSettings) -> Column:
    broadcast_items = items_df.sparkSession.sparkContext.broadcast(items_df.toArrow())

    @F.arrow_udf(_MATCHES_DDL)
    def benchmark_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _BenchmarkIndex(broadcast_items.value, settings)
        for texts in batches:
            chunk_results = (
                index.matches(texts[chunk]) for chunk in iter_chunk_slices(texts)
            )
            yield pa.array(
                [matches for result in chunk_results for matches in result],
                _MATCHES_TYPE,
            )

    return benchmark_matches("text")


class _BenchmarkIndex:
    """Per-task index of benchmark items, holding the word spans to find for each window size."""

    def __init__(self, items: pa.Table, settings: MatchSettings) -> None:
        self._matching = settings
        self._ids = items["item_id"].to_pylist()
        self._words = words = _normalise_and_tokenize(items["text"])
        self._indexes: dict[int, list[tuple]] = defaultdict(list)
        hashes = words.gram_hashes(settings.shingle_words)
        spans: list[tuple[np.ndarray, np.ndarray]] = []

        def add_spans(
            starts: np.ndarray, lengths: np.ndarray, radius: int | None
        ) -> None:
            if radius is None:
                spans.append((starts, lengths))
                return
            sizes = np.array(
                [settings.window_size(length) for length in lengths.tolist()]
            )
            for size in set(sizes.tolist()):
                mask = sizes == size
                index = HammingIndex(fingerprints(hashes, starts[mask], size), radius)
                self._indexes[size].append((index, starts[mask], lengths[mask]))

        has_min_words = words.counts >= max(
            settings.min_item_words, settings.shingle_words
        )
        add_spans(
            words.bounds[:-1][has_min_words],
            words.counts[has_min_words],
            settings.radius,
        )
        if excerpt_words := settings.excerpt_words:
            excerpt_starts = np.flatnonzero(words.starts_gram(excerpt_words))
            add_spans(
                excerpt_starts,
                np.full(len(excerpt_starts), excerpt_words),
                settings.excerpt_radius,
            )
        self._overlaps = None
        if spans:
            starts, lengths = map(np.concatenate, zip(*spans))
            similarity_args = settings.shingle_words, settings.min_similarity
            self._overlaps = OverlapIndex(words, starts, lengths, *similarity_args)

        patterns = {}
        for item_idx in np.flatnonzero(words.counts).tolist():
            pattern = b"".join(
                words.between(words.bounds[item_idx], words.bounds[item_idx + 1])
            )
            if (
                weighted_char_count(pattern.decode(errors="replace"))
                >= settings.min_item_chars
            ):
                patterns[item_idx] = pattern
        self._quotations = QuotationIndex(patterns) if patterns else None

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        words = _normalise_and_tokenize(texts)
        best: list[dict] = [{} for _ in range(len(texts))]
        for start, span_start, length, upper_bound in self._candidates(words):
            doc_idx = words.owners[start]
            item_id = self._ids[self._words.owners[span_start]]
            best_rank, _ = best[doc_idx].get(item_id, ((), None))
            tiebreaker = -start, -span_start, -length
            if (length * upper_bound, tiebreaker) <= best_rank:
                continue
            span_words = self._words.between(span_start, span_start + length)
            passage = words.between(
                start, min(start + length, words.bounds[doc_idx + 1])
            )
            similarity = weighted_jaccard_similarity(
                span_words, passage, self._matching.shingle_words
            )
            rank = length * similarity, tiebreaker
            if similarity >= self._matching.min_similarity and rank > best_rank:
                best[doc_idx][item_id] = rank, (
                    item_id,
                    start - words.bounds[doc_idx],
                    length,
                    similarity,
                )
        for start, item_idx in (
            self._quotations.search(words) if self._quotations else ()
        ):
            doc_idx = words.owners[start]
            item_id = self._ids[item_idx]
            length = self._words.counts[item_idx]
            best_rank, _ = best[doc_idx].get(item_id, ((), None))
            if (
                rank := (length, (-start, -self._words.bounds[item_idx], -length))
            ) > best_rank:
                best[doc_idx][item_id] = rank, (
                    item_id,
                    start - words.bounds[doc_idx],
                    length,
                    1.0,
                )
        return [[match for _, match in doc_matches.values()] for doc_matches in best]

    def _candidates(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield candidates as (passage start, span start, span length, similarity upper bound)."""
        if self._overlaps:
            yield from self._overlaps.search(words)
        if not self._indexes:
            return
        shingle_words = self._matching.shingle_words
        for size, offset, simhashes in window_fingerprints(
            words.gram_hashes(shingle_words), [*self._indexes]
        ):
            for index, span_starts, lengths in self._indexes[size]:
                for window_idx, span_idx in index.search(simhashes):
                    start = offset + window_idx
                    if (
                        start + size + shingle_words - 1
                        <= words.bounds[words.owners[start] + 1]
                    ):
                        yield start, int(span_starts[span_idx]), int(
                            lengths[span_idx]
                        ), 1.0


def weighted_jaccard_similarity(
    left: Sequence[bytes], right: Sequence[bytes], shingle_words: int
) -> float:
    """Return the weighted Jaccard similarity of two word sequences, which cannot both be empty."""
    left_counts = Counter(shingles(left, shingle_words))
    right_counts = Counter(shingles(right, shingle_words))

    def sum_weights(counts: Counter) -> int:
        return sum(count * sum(map(len, shingle)) for shingle, count in counts.items())

    return sum_weights(left_counts & right_counts) / sum_weights(
        left_counts | right_counts
    )


def _normalise_and_tokenize(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "
    )
    return TokenizedTexts(to_utf8_bytes(normalised), SPLIT_DROP_PUNCTUATION)
