"""Vectorised tokenization and hashing of text batches, using NumPy arrays within a task."""

from collections.abc import Iterable, Iterator, Sequence
from string import punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in chunks of about this size to bound memory use and fit in the CPU caches.
CHUNK_BYTES = 1 << 19


def _byte_classes(separators: str, punctuation_chars: str = "") -> bytes:
    characters = map(chr, range(256))
    return bytes(
        0 if c in separators else 2 if c in punctuation_chars else 1 for c in characters
    )


# Tokenization modes. A token is a run of bytes of the same class; class 0 marks separators.
SPLIT_ON_WHITESPACE = _byte_classes(whitespace)
SPLIT_DROP_PUNCTUATION = _byte_classes(whitespace + punctuation)
SPLIT_KEEP_PUNCTUATION = _byte_classes(whitespace, punctuation)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of SplitMix64.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class TokenizedTexts:
    """The tokens of a batch of UTF-8 texts, indexed consecutively across the batch.

    Text ``t`` has ``counts[t]`` tokens, starting at index ``bounds[t]``. Token ``i`` is
    ``data[starts[i]:ends[i]]``, belongs to text ``owners[i]`` and has the 64-bit ``hashes[i]``.
    """

    def __init__(
        self, texts: Sequence[bytes], byte_classes: bytes = SPLIT_ON_WHITESPACE
    ) -> None:
        self.data = b" ".join([b"", *texts, b" " * 8])
        class_ids = np.frombuffer(self.data.translate(byte_classes), np.uint8)
        run_starts = np.flatnonzero(class_ids[1:] != class_ids[:-1]) + 1
        token_runs = np.flatnonzero(class_ids[run_starts] != 0)
        self.starts = run_starts[token_runs]
        self.ends = run_starts[token_runs + 1]
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = _hash_spans(self.data, self.starts, self.ends - self.starts)

    def __len__(self) -> int:
        return len(self.starts)

    def between(self, first: int, stop: int) -> list[bytes]:
        spans = zip(self.starts[first:stop].tolist(), self.ends[first:stop].tolist())
        return [self.data[start:end] for start, end in spans]

    def places(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the zero-based position of each given token within its own text."""
        return token_indices - self.bounds[self.owners[token_indices]]

    def starts_gram(self, length: int) -> np.ndarray:
        """Return a mask of the tokens that start a full n-gram of ``length`` within their text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self)) >= length

    def gram_hashes(self, length: int, seed: int = 0) -> np.ndarray:
        """Hash the n-gram of ``length`` tokens starting at each token; see ``starts_gram``."""
        token_hashes = mix64(self.hashes + np.uint64(seed)) if seed else self.hashes
        ngram_hashes = token_hashes.copy()
        for offset in range(1, length):
            ngram_hashes *= _GOLDEN_GAMMA
            ngram_hashes[:-offset] += token_hashes[offset:]
        return mix64(ngram_hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` integers starting at ``starts[i]``."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def shingles(tokens: Sequence[bytes], length: int) -> Iterator[tuple[bytes, ...]]:
    """Return all shingles of ``length`` tokens. Shorter input yields one; empty input, none."""
    return zip(*(tokens[offset:] for offset in range(min(length, len(tokens)))))


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Slice a column at row boundaries into chunks of ``chunk_bytes``, plus at most one text."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    chunk_starts = np.flatnonzero(np.diff(ends // chunk_bytes, prepend=-1)).tolist()
    return map(slice, chunk_starts, [*chunk_starts[1:], len(texts)])


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks that hold about ``chunk_bytes`` of ``text`` each."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"], chunk_bytes):
            yield batch[chunk_slice]


def to_list_array(
    values: np.ndarray | pa.Array, counts: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split the values into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans in eight-byte blocks. ``data`` must extend at least seven bytes past each span."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    num_tail_blocks = (lengths[long_spans] - 1) // 8
    span = np.repeat(long_spans, num_tail_blocks)
    offset = 8 * concat_ranges(1, num_tail_blocks)
    tail_blocks = (
        blocks[starts[span] + offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span] - offset, 8)]
    )
    np.add.at(hashes, span, mix64(mix64(tail_blocks) + offset.view(np.uint64)))
    return hashes
