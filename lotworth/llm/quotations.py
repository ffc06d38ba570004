"""Exact substring search that ignores differences in word segmentation."""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np

from lotworth.llm.overlap import HashLookup
from lotworth.llm.words import TokenizedTexts, mix64, concat_ranges


class QuotationIndex:
    """Finds texts that contain an item as a substring, ignoring word separators.

    ``patterns`` maps each item id to its words joined without separators; no pattern may be empty.
    A match may start or end mid-word only in scripts that can be written without spaces.
    """

    def __init__(self, patterns: Mapping[int, bytes]) -> None:
        prefix_length = min(8, *map(len, patterns.values()))
        self._mask = np.uint64((1 << 8 * prefix_length) - 1)
        self._items: dict[bytes, list[int]] = defaultdict(list)
        self._lengths: dict[int, set[int]] = defaultdict(set)
        for item_id, pattern in patterns.items():
            self._items[pattern].append(item_id)
            self._lengths[int.from_bytes(pattern[:prefix_length], "little")].add(
                len(pattern)
            )
        self._heads = HashLookup(np.sort(mix64(np.array([*self._lengths], np.uint64))))

    def search(self, words: TokenizedTexts) -> Iterator[tuple[int, int]]:
        """Yield (start word index, item id) for each match."""
        word_lengths = words.ends - words.starts
        data = np.frombuffer(words.data, np.uint8)[
            concat_ranges(words.starts, word_lengths)
        ].tobytes()
        offsets = np.append(0, np.cumsum(word_lengths))
        prefixes = (
            np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,)) & self._mask
        )

        def splits_word(pos: int) -> bool:
            if offsets[offsets.searchsorted(pos)] == pos:
                return False
            prev_char = data[max(pos - 4, 0) : pos].decode(errors="ignore")[-1:]
            next_char = data[pos : pos + 4].decode(errors="ignore")[:1]
            return _is_space_delimited(prev_char) and _is_space_delimited(next_char)

        for pos in self._heads.search(mix64(prefixes))[0].tolist():
            for length in self._lengths[int(prefixes[pos])]:
                if item_ids := self._items.get(data[pos : pos + length]):
                    start_word = int(offsets.searchsorted(pos, "right")) - 1
                    within_text = (
                        pos + length
                        <= offsets[words.bounds[words.owners[start_word] + 1]]
                    )
                    if (
                        within_text
                        and not splits_word(pos)
                        and not splits_word(pos + length)
                    ):
                        yield from ((start_word, item_id) for item_id in item_ids)


def _is_space_delimited(char: str) -> bool:
    """Return True for digits and cased letters, whose scripts always separate words with spaces."""
    return char.islower() or char.isupper() or char.isdigit()


def weighted_char_count(text: str) -> int:
    """Count characters, weighting each CJK letter as three to reflect its information content."""
    return sum(
        3 if c.isalpha() and unicodedata.east_asian_width(c) == "W" else 1 for c in text
    )
