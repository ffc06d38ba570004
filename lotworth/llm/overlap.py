"""Exhaustive search for passages similar to a set of indexed word spans (no false negatives)."""

from collections.abc import Iterator

import numpy as np

from lotworth.llm.words import TokenizedTexts, concat_ranges

# To bound memory, hits are processed in groups whose spans total about this many shingles.
_GROUP_SHINGLES = 1 << 18
_TABLE_BITS = 20


class HashLookup:
    """Looks up uniformly distributed 64-bit hashes in a sorted array of distinct hashes."""

    def __init__(self, sorted_hashes: np.ndarray) -> None:
        self._known = sorted_hashes
        # This small prefilter on the leading bits rejects most queries.
        self._table = np.zeros(1 << _TABLE_BITS, bool)
        self._table[sorted_hashes >> (64 - _TABLE_BITS)] = True

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching queries and of the stored hashes they match."""
        query_indices = np.flatnonzero(self._table[queries >> (64 - _TABLE_BITS)])
        hash_indices = np.searchsorted(self._known, queries[query_indices])
        is_match = self._known.take(hash_indices, mode="clip") == queries[query_indices]
        return query_indices[is_match], hash_indices[is_match]


class OverlapIndex:
    """Finds every passage whose weighted Jaccard similarity with a span may reach a threshold.

    Span ``s`` covers ``word_counts[s]`` words starting at ``span_starts[s]``. A passage has the
    same length, truncated at the end of its text. A match must share ``min_similarity`` of the
    span's weight, so each span is indexed by its rarest shingles until the remaining weight falls
    below that fraction (prefix filtering). Around each hit, the weight of the shingles shared with
    the span gives an upper bound on the similarity.
    """

    def __init__(
        self,
        words: TokenizedTexts,
        span_starts: np.ndarray,
        word_counts: np.ndarray,
        shingle_words: int,
        min_similarity: float,
    ) -> None:
        self._firsts = span_starts
        self._counts = word_counts
        self._sizes = word_counts - shingle_words + 1
        self._length = shingle_words
        self._threshold = min_similarity
        hashes, shingle_ids, frequencies = np.unique(
            words.gram_hashes(shingle_words), return_inverse=True, return_counts=True
        )
        self._kinds = HashLookup(hashes)
        # Shingle occurrences, encoded as shingle_id * stride + position and sorted.
        self._stride = len(words)
        occurrences = np.sort(shingle_ids * self._stride + np.arange(len(words)))
        self._places = np.append(occurrences, len(hashes) * self._stride)

        weights = _shingle_weights(words, shingle_words)
        span_ids = np.repeat(np.arange(len(span_starts)), self._sizes)
        positions = concat_ranges(span_starts, self._sizes)
        positions = positions[
            np.lexsort(
                (-weights[positions], frequencies[shingle_ids[positions]], span_ids)
            )
        ]
        weight_sums = _prefix_sums(weights[positions])
        bounds = _prefix_sums(self._sizes)
        self._totals = np.diff(weight_sums[bounds])
        in_prefix = (
            weight_sums[bounds[span_ids + 1]] - weight_sums[:-1]
        ) / self._totals[span_ids] >= min_similarity
        postings = np.unique(
            shingle_ids[positions[in_prefix]] * len(span_starts) + span_ids[in_prefix]
        )
        keys, self._entries = np.divmod(postings, len(span_starts))
        # The spans indexed under shingle k are _entries[_offsets[k]:_offsets[k + 1]].
        self._offsets = np.searchsorted(keys, np.arange(len(hashes) + 1))
        self._work = np.diff(_prefix_sums(self._sizes[self._entries])[self._offsets])

    def search(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int, float]]:
        """Yield (passage start, span start, span word count, similarity upper bound) tuples.

        Each matching pair is yielded at least once with a valid upper bound, and may be yielded
        again with a lower value.
        """
        matched_positions, matched_ids = self._kinds.search(
            words.gram_hashes(self._length)
        )
        shingle_ids = np.full(len(words), -1)
        shingle_ids[matched_positions] = matched_ids
        weights = _shingle_weights(words, self._length)
        weight_sums = _prefix_sums(weights)
        matched_sums = _prefix_sums(weights * (shingle_ids >= 0))
        hits = matched_positions[
            (self._work[matched_ids] > 0)
            & words.starts_gram(self._length)[matched_positions]
        ]
        group_ids = np.cumsum(self._work[shingle_ids[hits]]) // _GROUP_SHINGLES
        for group_hits in np.split(hits, np.flatnonzero(np.diff(group_ids)) + 1):
            span_ids, starts = self._around(
                words, group_hits, shingle_ids[group_hits], matched_sums
            )
            stops = self._stops(words, span_ids, starts)
            overlap_sums = _prefix_sums(
                weights[starts] * self._holds(span_ids, shingle_ids[starts])
            )
            ends = np.searchsorted(
                span_ids * len(words) + starts, span_ids * len(words) + stops
            )
            overlap = np.minimum(
                overlap_sums[ends] - overlap_sums[:-1], self._totals[span_ids]
            )
            upper_bounds = overlap / (
                self._totals[span_ids]
                + weight_sums[stops]
                - weight_sums[starts]
                - overlap
            )
            candidates = np.flatnonzero(upper_bounds >= self._threshold)
            # Yield the best candidates first so the caller can prune most of the rest.
            candidates = candidates[
                np.argsort(
                    -upper_bounds[candidates] * self._counts[span_ids[candidates]],
                    kind="stable",
                )
            ]
            span_starts, word_counts = (
                self._firsts[span_ids[candidates]],
                self._counts[span_ids[candidates]],
            )
            yield from zip(
                *(
                    c.tolist()
                    for c in (
                        starts[candidates],
                        span_starts,
                        word_counts,
                        upper_bounds[candidates],
                    )
                )
            )

    def _around(
        self,
        words: TokenizedTexts,
        hits: np.ndarray,
        shingle_ids: np.ndarray,
        matched_sums: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (span id, shingle position) pairs for the passages containing each hit.

        Hits are pruned if they miss the threshold even when counting the shingles of all spans.
        """
        counts = self._offsets[shingle_ids + 1] - self._offsets[shingle_ids]
        span_ids = self._entries[concat_ranges(self._offsets[shingle_ids], counts)]
        hits = np.repeat(hits, counts)
        starts = np.maximum(
            hits - self._sizes[span_ids] + 1, words.bounds[words.owners[hits]]
        )
        stops = self._stops(words, span_ids, hits)
        upper_bounds = (matched_sums[stops] - matched_sums[starts]) / self._totals[
            span_ids
        ]
        candidates = np.flatnonzero(upper_bounds >= self._threshold)
        candidates = candidates[np.argsort(span_ids[candidates], kind="stable")]
        span_ids = span_ids[candidates]
        starts = starts[candidates]
        stops = stops[candidates]
        starts[1:] = np.maximum(
            starts[1:], stops[:-1] * (span_ids[1:] == span_ids[:-1])
        )
        return np.repeat(span_ids, stops - starts), concat_ranges(
            starts, stops - starts
        )

    def _stops(
        self, words: TokenizedTexts, span_ids: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return the exclusive end of the shingle range for the passage at each start."""
        text_ends = words.bounds[words.owners[starts] + 1] - self._length + 1
        return np.minimum(starts + self._sizes[span_ids], text_ends)

    def _holds(self, span_ids: np.ndarray, shingle_ids: np.ndarray) -> np.ndarray:
        """Return whether each span contains the corresponding shingle. Id -1 never matches."""
        start_keys = shingle_ids * self._stride + self._firsts[span_ids]
        return (
            self._places[np.searchsorted(self._places, start_keys)]
            < start_keys + self._sizes[span_ids]
        )


def _shingle_weights(words: TokenizedTexts, shingle_words: int) -> np.ndarray:
    """Return the total byte length of the words in the shingle starting at each position."""
    word_lengths = words.ends - words.starts
    weights = word_lengths.copy()
    for offset in range(1, shingle_words):
        weights[:-offset] += word_lengths[offset:]
    return weights


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(values))
