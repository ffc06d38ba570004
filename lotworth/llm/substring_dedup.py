"""Deduplicate substrings across a corpus using fixed-block anchors, keeping first occurrences.

1. Split each text into blocks of half a window, so every window contains a full block. Index the
   blocks and probe the index with a rolling hash at every word. When a block recurs, both
   positions are hits. Text without duplicates has no hits and needs no further comparison.
2. Extend each hit to the candidate windows around it. Pairwise extension would be quadratic in the
   number of copies of a passage, so candidates are compared by 128-bit fingerprint instead, and
   only the first occurrence of each is kept.
3. All other candidates are duplicates. Merge overlapping ones into maximal spans and remove them.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotworth.llm.frames import document_key, null_safe_join_key, with_struct_fields
from lotworth.llm.words import (
    TokenizedTexts,
    chunk_batches,
    to_list_array,
    mix64,
    iter_chunk_slices,
    to_utf8_bytes,
)
from lotworth.session import get_parallelism
from lotworth.sources.storage import ScratchFolder, stored

# The index is hash-partitioned. Each bucket holds the probes for about this many bytes of text.
_BUCKET_BYTES = 8 << 20
# Probes are deduplicated within chunks of this many bytes of text before the shuffle.
_PROBE_CHUNK_BYTES = 4 << 20

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))
_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": _SPANS_TYPE,
    }
)
_RESULT_DDL = "text string, n_words long, n_removed long, removed_spans array<struct<start int, length int>>"


def dedup_substrings(docs: DataFrame, window: int = 20) -> DataFrame:
    """Deduplicate passages in ``text``, and add ``n_words``, ``n_removed`` and ``removed_spans``.

    A word is removed if it is part of a sequence of ``window`` words that also starts earlier in
    the input: under a smaller ``doc_id``, or earlier in the same text. Words are split on ASCII
    whitespace and compared exactly. Each span records its zero-based start and length in words.
    Spans are removed along with their trailing whitespace; the rest of the text is unchanged.

    Every row is returned. Null text stays null and has no words. Null ids sort first. Rows with
    the same id and text count as one document and get the same result; different texts that share
    an id are ordered by hash. Texts may have any length, and the input may be empty. Other columns
    pass through unless they share an output column's name.
    """
    if window < 1:
        raise ValueError("A window must have at least one word")
    with ScratchFolder(docs.sparkSession) as scratch:
        first_occurrences = scratch.store(_find_first_occurrences(docs))
        total_bytes = first_occurrences.agg(F.sum("bytes")).first()[0] or 0
        hits = stored(_find_anchor_hits(docs, _anchor_block_size(window), total_bytes))
        match_positions = hits.join(
            stored(_find_earliest_windows(docs, first_occurrences, hits, window)),
            "id",
            "left",
        )
    earliest_starts = F.try_element_at(
        match_positions["earliest"], F.xxhash64(docs["text"])
    )
    result = _remove_duplicate_spans(
        docs["text"], match_positions["hits"], earliest_starts, window
    )
    return with_struct_fields(
        docs,
        result,
        docs.join(
            match_positions, null_safe_join_key(docs) == match_positions["id"], "left"
        ),
    )


def _anchor_block_size(window: int) -> int:
    """Return the largest block size for which every window contains a full block."""
    return (window + 1) // 2


def _find_first_occurrences(docs: DataFrame) -> DataFrame:
    """Return the earliest ``doc`` for each distinct text and the total ``bytes`` of its copies."""
    first_doc = F.min(document_key(docs))
    total_bytes = F.sum(F.octet_length("text"))
    distinct_texts = docs.groupBy(F.md5("text")).agg(
        first_doc.alias("doc"), total_bytes.alias("bytes")
    )
    return distinct_texts.select("doc", "bytes")


def _find_anchor_hits(docs: DataFrame, block: int, total_bytes: int) -> DataFrame:
    """Return the positions of ``hits`` per ``id``. False positives only cost extra comparisons."""
    num_partitions = get_parallelism(docs.sparkSession)
    num_buckets = num_partitions * (total_bytes // (num_partitions * _BUCKET_BYTES) + 1)
    # Sort for determinism: a retried task must deduplicate the same rows together.
    texts = docs.select(
        null_safe_join_key(docs).alias("id"), "text"
    ).sortWithinPartitions("id", "text")
    return (
        texts.mapInArrow(
            partial(_rolling_hash_keys, block=block, buckets=num_buckets),
            "bucket long, keys array<int>, ids array<long>, places array<int>",
        )
        .withColumn("bucket", F.col("bucket").cast("int"))
        .repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _probe_bucket(bucket, block), "id long, places array<int>"
        )
        .groupBy("id")
        .agg(F.flatten(F.collect_list("places")).alias("hits"))
    )


def _rolling_hash_keys(
    batches: Iterator[pa.RecordBatch], block: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash the block starting at each word, and pack the keys into one row per bucket.

    A key that repeats within a chunk is sent to its bucket once, from an indexed position if it
    has one. All its positions immediately count as hits. These are routed to negative buckets by
    document, so a hot key (e.g. a passage shared by a third of the corpus) does not cause skew.
    """
    for chunk in chunk_batches(batches, _PROBE_CHUNK_BYTES):
        words = TokenizedTexts(to_utf8_bytes(chunk["text"]))
        starts = np.flatnonzero(words.starts_gram(block))
        if not len(starts):
            continue
        keys = words.gram_hashes(block)[starts] >> 1
        ids = chunk["id"].to_numpy()[words.owners[starts]]
        positions = words.places(starts)

        order = np.argsort(keys << 1 | (positions % block != 0))
        key_boundaries = np.r_[True, np.diff(keys[order]) != 0, True]
        distinct_probes = np.sort(order[key_boundaries[:-1]])
        local_hits = np.sort(order[~(key_boundaries[:-1] & key_boundaries[1:])])
        key_buckets = (keys[distinct_probes] >> 32).astype(np.int64) % buckets
        doc_buckets = (
            -1 - mix64(ids[local_hits].view(np.uint64)).view(np.int64) % buckets
        )
        for indices, bucket_ids in (distinct_probes, key_buckets), (
            local_hits,
            doc_buckets,
        ):
            yield _collect_lists_by_group(
                "bucket",
                bucket_ids,
                keys=keys[indices].astype(np.int32),
                ids=ids[indices],
                places=positions[indices].astype(np.int32),
            )


def _probe_bucket(bucket: pa.Table, block: int) -> pa.Table:
    """Return the positions whose key matches an indexed block and occurs more than once."""
    keys, ids, positions = (
        pc.list_flatten(bucket[c]).to_numpy() for c in ("keys", "ids", "places")
    )
    if bucket["bucket"][0].as_py() < 0:
        return pa.table(_collect_lists_by_group("id", ids, places=positions))
    indexed_keys = pa.array(keys[positions % block == 0])
    key_indices = pc.index_in(keys, indexed_keys).fill_null(-1).to_numpy()
    matches = np.flatnonzero(key_indices >= 0)
    hits = matches[np.bincount(key_indices[matches])[key_indices[matches]] > 1]
    return pa.table(
        {"id": ids[hits], "places": to_list_array(positions[hits], np.ones_like(hits))}
    )


def _collect_lists_by_group(
    group_col: str, group_keys: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per distinct group key, with each column's values collected into a list."""
    order = np.argsort(group_keys, kind="stable")
    distinct_keys, counts = np.unique(group_keys, return_counts=True)
    list_columns = {
        column: to_list_array(values[order], counts)
        for column, values in columns.items()
    }
    return pa.record_batch({group_col: distinct_keys, **list_columns})


def _find_earliest_windows(
    docs: DataFrame, first_occurrences: DataFrame, hits: DataFrame, window: int
) -> DataFrame:
    """For each ``id``, map text hashes to the positions where candidate windows first occur.

    Later copies of a text and repeats within a text cannot be first, so neither is shuffled.
    """

    def fingerprint_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            words = TokenizedTexts(to_utf8_bytes(chunk["text"]))
            starts = np.flatnonzero(
                _candidate_window_mask(words, chunk["hits"], window)
            )
            high, low = (
                words.gram_hashes(window, seed).view(np.int64) for seed in (0, 1)
            )
            _, first_indices = np.unique(
                high[starts] + words.owners[starts], return_index=True
            )
            unique_starts = starts[np.sort(first_indices)]
            doc_keys = chunk["doc"].take(words.owners[unique_starts])
            positions = words.places(unique_starts)
            yield pa.record_batch(
                {
                    "high": high[unique_starts],
                    "low": low[unique_starts],
                    "doc": doc_keys,
                    "place": positions,
                }
            )

    candidate_docs = first_occurrences.withColumn(
        "id", F.coalesce("doc.id", "doc.text_hash")
    ).join(hits, "id")
    return (
        docs.select(document_key(docs).alias("doc"), "text")
        .join(candidate_docs.select("doc", "hits"), "doc")
        .mapInArrow(
            fingerprint_windows,
            "high long, low long, doc struct<id long, text_hash long>, place long",
        )
        .groupBy("high", "low")
        .agg(F.min(F.struct("doc.id", "doc.text_hash", "place")).alias("first"))
        .groupBy(
            F.coalesce("first.id", "first.text_hash").alias("id"), "first.text_hash"
        )
        .agg(F.collect_list(F.col("first.place").cast("int")).alias("places"))
        .groupBy("id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("text_hash", "places"))).alias(
                "earliest"
            )
        )
    )


def _candidate_window_mask(
    words: TokenizedTexts, hits: pa.ListArray, window: int
) -> np.ndarray:
    """Return a mask of the words that start a window whose first full block may be a hit."""
    precedes_hit = _dilate_mask(
        _positions_to_mask(words, hits)[::-1], _anchor_block_size(window)
    )[::-1]
    return precedes_hit & words.starts_gram(window)


def _positions_to_mask(words: TokenizedTexts, positions: pa.ListArray) -> np.ndarray:
    """Convert per-text position lists to a boolean mask over all words.

    Texts with the same id share their hits, so out-of-range positions are ignored.
    """
    text_indices = np.repeat(
        np.arange(len(positions)),
        pc.list_value_length(positions).fill_null(0).to_numpy(),
    )
    flat_positions = positions.flatten().to_numpy()
    mask = np.zeros(len(words), bool)
    mask[
        (words.bounds[text_indices] + flat_positions)[
            flat_positions < words.counts[text_indices]
        ]
    ] = True
    return mask


def _dilate_mask(mask: np.ndarray, length: int) -> np.ndarray:
    """Extend each True value forward to cover ``length`` positions, including its own."""
    prefix_sums = np.cumsum(mask)
    return (
        prefix_sums
        > np.r_[np.zeros(length, prefix_sums.dtype), prefix_sums][: len(prefix_sums)]
    )


def _remove_duplicate_spans(
    text: Column, hits: Column, earliest_starts: Column, window: int
) -> Column:
    @F.arrow_udf(_RESULT_DDL)
    def remove_duplicates(
        texts: pa.Array, hits: pa.Array, earliest_starts: pa.Array
    ) -> pa.Array:
        result_chunks = [pa.array([], _RESULT_TYPE)]
        for chunk in iter_chunk_slices(texts):
            words = TokenizedTexts(to_utf8_bytes(texts[chunk]))
            duplicate_mask = _candidate_window_mask(
                words, hits[chunk], window
            ) & ~_positions_to_mask(words, earliest_starts[chunk])
            removal_mask = _dilate_mask(duplicate_mask, window)
            validity = enumerate(texts[chunk].is_valid().to_pylist())
            results = [
                (
                    _build_dedup_result(words, i, removal_mask)
                    if is_valid
                    else (None, 0, 0, [])
                )
                for i, is_valid in validity
            ]
            result_chunks.append(pa.array(results, _RESULT_TYPE))
        return pa.concat_arrays(result_chunks)

    return remove_duplicates(text, hits, earliest_starts)


def _build_dedup_result(
    words: TokenizedTexts, text_index: int, removal_mask: np.ndarray
) -> tuple:
    """Build the result fields for one text, given the removal mask over all words."""
    word_start, word_stop = words.bounds[text_index : text_index + 2]
    byte_start = words.text_starts[text_index]
    byte_stop = words.text_starts[text_index + 1] - 1
    if not (text_mask := removal_mask[word_start:word_stop]).any():
        return words.data[byte_start:byte_stop], len(text_mask), 0, []
    span_bounds = np.flatnonzero(np.diff(text_mask, prepend=False, append=False))
    offsets = [
        byte_start,
        *np.append(words.starts[word_start:word_stop], byte_stop)[span_bounds],
        byte_stop,
    ]
    deduped_text = b"".join(
        words.data[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])
    )
    spans = [
        (start, stop - start) for start, stop in span_bounds.reshape(-1, 2).tolist()
    ]
    return deduped_text, len(text_mask), int(text_mask.sum()), spans
