"""SimHash fingerprints of sliding windows, and exact search within a Hamming radius."""

from collections.abc import Iterator, Sequence

import numpy as np

from lotworth.llm.words import concat_ranges

_BLOCKS, _BLOCK_BITS = 4, 16
# Votes are counted in chunks of _STRETCH windows to fit in the CPU cache. Fingerprints are
# searched in batches of _RUN windows to amortize call overhead.
_STRETCH, _RUN = 2048, 32_768


def fingerprints(
    hashes: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the 64-bit SimHash (bitwise majority) of the ``window_size`` hashes at each start."""
    votes = np.zeros((len(starts), 64), np.min_scalar_type(window_size))
    for offset in range(window_size):
        votes += _unpack_bits(hashes[starts + offset])
    return np.packbits(votes > window_size // 2).view(np.uint64)


def window_fingerprints(
    hashes: np.ndarray, window_sizes: Sequence[int]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (window size, batch start, fingerprints) batches covering all windows of each size."""
    chunk_size = max(_STRETCH, *window_sizes, 0)
    batch_size = max(_RUN // chunk_size, 1) * chunk_size
    for batch_start in range(0, len(hashes) if window_sizes else 0, batch_size):
        chunk_starts = range(
            batch_start, min(batch_start + batch_size, len(hashes)), chunk_size
        )
        chunk_fingerprints = [
            _first_window_fingerprints(hashes[start:], window_sizes, chunk_size)
            for start in chunk_starts
        ]
        for window_size, chunks in zip(window_sizes, zip(*chunk_fingerprints)):
            yield window_size, batch_start, np.concatenate(chunks)


class HammingIndex:
    """Finds all indexed fingerprints within a Hamming radius of a query.

    Uses multi-index hashing with four blocks per fingerprint. Two fingerprints within distance
    ``radius`` differ by at most ``radius // 4`` bits in at least one block, so each block is
    indexed under every value within that distance.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        block_values = np.arange(1 << _BLOCK_BITS, dtype=np.int32)
        flip_masks = block_values[np.bitwise_count(block_values) <= radius // _BLOCKS]
        neighbors = fingerprints.view(np.uint16).reshape(-1, _BLOCKS, 1) ^ flip_masks
        keys = (neighbors * _BLOCKS + block_values[:_BLOCKS, None]).ravel()
        # The entries for key k are _entries[_offsets[k]:_offsets[k + 1]].
        self._entries = (np.argsort(keys) // neighbors[0].size).astype(np.int32)
        counts = np.bincount(keys, minlength=len(block_values) * _BLOCKS)
        self._offsets = np.append(0, np.cumsum(counts)).astype(
            np.min_scalar_type(len(keys))
        )
        # Bitmask of the blocks indexed under each value. This small prefilter rejects most queries.
        self._blocks_of = np.packbits(counts.reshape(-1, _BLOCKS), 1, "little").ravel()
        self._own_bits = (1 << np.arange(_BLOCKS, dtype=np.uint8)).view(np.uint32)[0]

    def search(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return the (query index, fingerprint index) pairs within the Hamming radius."""
        blocks = queries.view(np.uint16).astype(np.intp)
        block_matches = (
            self._blocks_of.take(blocks, mode="clip").view(np.uint32) & self._own_bits
        )
        probes = np.flatnonzero(block_matches.view(np.uint8) != 0)
        query_indices = probes // _BLOCKS
        keys = blocks.take(probes) * _BLOCKS + (probes - query_indices * _BLOCKS)
        starts = self._offsets.take(keys).astype(np.intp)
        counts = self._offsets.take(keys + 1) - starts
        query_indices = np.repeat(query_indices, counts)
        candidates = self._entries.take(concat_ranges(starts, counts))
        distances = np.bitwise_count(
            queries.take(query_indices) ^ self._fingerprints.take(candidates)
        )
        matches = np.flatnonzero(distances <= self._radius)
        return set(zip(query_indices[matches].tolist(), candidates[matches].tolist()))


def _first_window_fingerprints(
    hashes: np.ndarray, window_sizes: Sequence[int], num_windows: int
) -> list[np.ndarray]:
    """Return the fingerprints of the first ``num_windows`` windows of each size.

    A window's votes are the difference of two prefix sums. Counters are packed into 64-bit
    integers for summing; any carry into an adjacent counter cancels out in the difference.
    """
    counter_dtype = np.min_scalar_type(max(window_sizes))
    packed_counters = (
        _unpack_bits(hashes[: num_windows + max(window_sizes) - 1])
        .astype(counter_dtype, copy=False)
        .view(np.uint64)
    )
    prefix_sums = np.zeros(
        (len(packed_counters) + 1, packed_counters.shape[1]), np.uint64
    )
    np.cumsum(packed_counters, axis=0, out=prefix_sums[1:])
    results = []
    for window_size in window_sizes:
        end_sums = prefix_sums[window_size : window_size + num_windows]
        votes = (end_sums - prefix_sums[: len(end_sums)]).view(counter_dtype)
        results.append(np.packbits(votes > window_size // 2).view(np.uint64))
    return results


def _unpack_bits(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
