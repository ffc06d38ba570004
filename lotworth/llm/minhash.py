"""MinHash signatures and a sequential Bayesian test for pruning candidate pairs."""

import math
from collections.abc import Sequence
from hashlib import blake2b
from itertools import compress

import numpy as np
import pyarrow as pa

from lotworth.llm.words import (
    TokenizedTexts,
    to_list_array,
    mix64,
    shingles,
    iter_chunk_slices,
    to_utf8_bytes,
)

# Batch count and hashes per batch for the pruning test. The sketch stores one byte per hash.
BATCHES, BATCH_HASHES = 10, 32
SKETCH_BYTES = BATCHES * BATCH_HASHES
SIGNATURE_DDL = "n_shingles long, digest binary, bands array<long>, sketch binary"

_SIGNATURE_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "bands": pa.list_(pa.int64()),
        "sketch": pa.binary(),
    }
)
# Use the longest LSH band in which a pair at the threshold collides with at least this probability.
_BAND_HIT_RATE = 0.15
_MAX_BAND_HASHES = 32


class MinHash:
    """Near-duplicate matcher with a configurable similarity threshold and false negative rate.

    Texts are lowercased (ASCII only) and split on ASCII whitespace. Two texts match if their sets
    of ``shingle_words``-word shingles have a Jaccard similarity of at least ``min_percent``.
    ``miss_probability`` is the approximate false negative rate at the threshold, split evenly
    between LSH banding and pruning. The rate falls steeply above the threshold.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        min_percent: int = 80,
        miss_probability: float = 1e-4,
        seed: int = 0,
    ) -> None:
        if shingle_words < 1 or not 0 < min_percent <= 100:
            raise ValueError(
                "Shingles need a word, and the threshold must be 1 to 100 percent"
            )
        if not 0 < miss_probability < 1:
            raise ValueError("The miss probability must lie between 0 and 1")
        self.shingle_words = shingle_words
        self.min_percent = min_percent
        self.seed = seed
        self.band_shape = _band_shape(min_percent / 100, miss_probability / 2)
        self.min_matches = _min_matches(min_percent / 100, miss_probability / 2)

    def sign(self, texts: pa.Array) -> pa.Array:
        """Compute each text's signature: shingle set size and digest, band keys and sketch."""
        signatures = [
            self._sign_piece(texts[chunk]) for chunk in iter_chunk_slices(texts)
        ]
        return pa.concat_arrays([pa.array([], _SIGNATURE_TYPE), *signatures])

    def survivors(
        self, sketches: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs of ``sketches`` that may be similar. The first batch prunes most."""
        matches = np.zeros(len(left), np.int64)
        for batch, min_matches in zip(np.hsplit(sketches, BATCHES), self.min_matches):
            matches += np.count_nonzero(batch[left] == batch[right], axis=1)
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right

    def link_to_any(
        self, texts: Sequence[bytes], others: Sequence[bytes]
    ) -> list[bool]:
        """Return whether each text matches any of ``others`` by exact Jaccard similarity.

        A text's overlap with any one of ``others`` is at most its overlap with their union. This
        upper bound can rule out a whole cluster of near duplicates with a single intersection.
        """
        other_sets = [self._shingle_set(other) for other in others]
        sizes = np.array([len(s) for s in other_sets])
        all_shingles = set().union(*other_sets)

        def meets_threshold(
            overlap: np.ndarray | int, total: np.ndarray | int
        ) -> np.ndarray | bool:
            return (overlap > 0) & (
                100 * overlap >= self.min_percent * (total - overlap)
            )

        has_match = []
        for query_set in map(self._shingle_set, texts):
            max_overlap = np.minimum(sizes, len(query_set & all_shingles))
            candidates = compress(
                other_sets, meets_threshold(max_overlap, len(query_set) + sizes)
            )
            has_match.append(
                any(
                    meets_threshold(len(query_set & s), len(query_set) + len(s))
                    for s in candidates
                )
            )
        return has_match

    def _shingle_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        return set(shingles(text.lower().split(), self.shingle_words))

    def _sign_piece(self, texts: pa.Array) -> pa.Array:
        hash_sets = self._hashed_sets(
            TokenizedTexts([text.lower() for text in to_utf8_bytes(texts)])
        )
        sizes = np.array([len(hashes) for hashes in hash_sets])
        n_bands, band_size = self.band_shape
        min_hashes = self._minima(
            np.concatenate(hash_sets), sizes, max(n_bands * band_size, SKETCH_BYTES)
        )
        band_keys = np.arange(n_bands, dtype=np.uint64) << 32
        for row in np.hsplit(min_hashes[:, : n_bands * band_size], band_size):
            band_keys = mix64(band_keys + row)
        fields = [
            sizes,
            [blake2b(hashes, digest_size=16).digest() for hashes in hash_sets],
            to_list_array(
                band_keys.ravel().view(np.int64), np.full(len(hash_sets), n_bands)
            ),
            [row.tobytes() for row in min_hashes[:, :SKETCH_BYTES].astype(np.uint8)],
        ]
        return pa.StructArray.from_arrays(fields, _SIGNATURE_TYPE.names)

    def _hashed_sets(self, words: TokenizedTexts) -> list[np.ndarray]:
        """Return each text's sorted distinct shingle hashes. A short text counts as one shingle."""
        lengths = np.minimum(words.counts, self.shingle_words).clip(1).tolist()
        ngram_hashes = {length: words.gram_hashes(length) for length in set(lengths)}
        hash_sets = []
        for start, stop, length in zip(
            words.bounds.tolist(), words.bounds[1:].tolist(), lengths
        ):
            hashes = np.sort(ngram_hashes[length][start : stop - length + 1])
            hash_sets.append(
                np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            )
        return hash_sets

    def _minima(
        self, hashes: np.ndarray, sizes: np.ndarray, n_permutations: int
    ) -> np.ndarray:
        """Return each set's minimum hash under each permutation (multiplying by an odd number)."""
        seeds = np.arange(1, n_permutations + 1, dtype=np.uint64) + np.uint64(
            self.seed << 32
        )
        values = (hashes >> 32).astype(np.uint32)
        is_nonempty = sizes > 0
        offsets = (np.cumsum(sizes) - sizes)[is_nonempty]
        min_hashes = np.zeros((len(sizes), n_permutations), np.uint32)
        multipliers = mix64(seeds).astype(np.uint32) | 1
        min_hashes[is_nonempty] = np.transpose(
            [np.minimum.reduceat(values * a, offsets) for a in multipliers]
        )
        return min_hashes


def _band_shape(threshold: float, miss_probability: float) -> tuple[int, int]:
    """Return the number of LSH bands and the number of hashes per band."""
    valid_sizes = [
        n for n in range(1, _MAX_BAND_HASHES + 1) if threshold**n >= _BAND_HIT_RATE
    ]
    band_size = max(valid_sizes, default=1)
    if threshold == 1:
        return 1, band_size
    return math.ceil(math.log(miss_probability, 1 - threshold**band_size)), band_size


def _min_matches(threshold: float, miss_probability: float) -> list[int]:
    """Return the minimum cumulative matches a pair needs after each batch to avoid pruning.

    Under a uniform prior, m matches in n hashes give the match rate a Beta(m + 1, n - m + 1)
    posterior, whose mass above p equals P(Binomial(n + 1, p) <= m). A pair is pruned when that
    mass is below the batch's share of ``miss_probability``, where p is the threshold plus the
    probability of a one-byte collision between different hashes.
    """
    rate = threshold + (1 - threshold) / 256
    cutoffs = []
    for n in range(BATCH_HASHES, SKETCH_BYTES + 1, BATCH_HASHES):
        pmf = [
            math.comb(n + 1, m) * rate**m * (1 - rate) ** (n + 1 - m) for m in range(n)
        ]
        cutoffs.append(int(np.searchsorted(np.cumsum(pmf), miss_probability / BATCHES)))
    return cutoffs
