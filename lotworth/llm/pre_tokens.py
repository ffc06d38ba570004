"""Split text into pre-tokens, the segments within which byte-level BPE applies merges.

Split patterns use the Unicode letter and number classes, which grow with each Unicode version.
Models are served through tiktoken, so training token ids must follow its definition of those
classes, whichever version the ``regex`` package supports. tiktoken is used only to look up those
two character sets.
"""

import sys
from functools import cache

import regex
import tiktoken

# Matches contractions and runs of letters, digits, other symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A letter, a digit and a symbol whose character classes are the same in every Unicode version.
_CHAR_CLASS_PLACEHOLDERS = {r"\p{L}+": "字", r"\p{N}+": "0"}
_OTHER_CHAR_PLACEHOLDER = "�"


class PreTokenizer:
    """Splits text into the matches of a regex pattern."""

    def __init__(self, pattern: str = SPLIT_PATTERN) -> None:
        self._pattern = regex.compile(pattern)
        self._stand_ins = _stand_ins()
        self._disputed = frozenset(map(chr, self._stand_ins))

    def __call__(self, text: str) -> list[str]:
        if text.isascii() or self._disputed.isdisjoint(text):
            return self._pattern.findall(text, concurrent=False)
        matches = self._pattern.finditer(text.translate(self._stand_ins))
        return [text[match.start() : match.end()] for match in matches]


@cache
def _stand_ins() -> dict[int, str]:
    """Map code points where regex and tiktoken disagree to a placeholder of tiktoken's class."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    encoding_kwargs = {
        "mergeable_ranks": {bytes([b]): b for b in range(256)},
        "special_tokens": {},
    }
    regex_only, tiktoken_only = {}, {}
    for pattern, placeholder in _CHAR_CLASS_PLACEHOLDERS.items():
        matched_bytes = tiktoken.Encoding(
            pattern, pat_str=pattern, **encoding_kwargs
        ).encode_ordinary(all_chars)
        tiktoken_chars = set(bytes(matched_bytes).decode())
        regex_chars = set("".join(regex.findall(pattern, all_chars)))
        regex_only |= dict.fromkeys(
            regex_chars - tiktoken_chars, _OTHER_CHAR_PLACEHOLDER
        )
        tiktoken_only |= dict.fromkeys(tiktoken_chars - regex_chars, placeholder)
    return str.maketrans(regex_only | tiktoken_only)
