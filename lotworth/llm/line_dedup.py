"""Deduplicate lines across a corpus, matching exactly or within one character edit.

Near duplicates are found with a deletion-neighbourhood join. A variant of a line is the prefix and
suffix around a gap that deletes zero or one characters. Two lines are within one edit if and only
if they share a variant. All lines sharing a variant are therefore within one edit of each other,
so each is compared only with the earliest of them, never with the whole group.

A corpus has twice as many variants as characters, so their hash keys are built coarse to fine:
first the gap is half the line, then a block of that half, then one character of that block. A
coarse key unique to one line cannot produce a shared variant, so it is pruned without losing any
matches. Everything runs in Spark SQL.

Every intermediate table grows with the corpus and is many times larger in memory than the
compressed file size Spark uses to decide on a broadcast, so all joins are sort-merge joins.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotworth.functions.columns import with_columns_no_pushdown
from lotworth.llm.frames import (
    document_key,
    indexes,
    let,
    make_struct,
    with_struct_fields,
)
from lotworth.llm.groups import with_group_aggregates
from lotworth.sources.storage import ScratchFolder, stored

_LINE_WHITESPACE = " \t\x0b\x0c\r"
# Number of context characters on each side of a gap that are passed to ``levenshtein``.
_MARGIN = 8


def dedup_lines(
    docs: DataFrame, max_edits: int = 1, min_near_chars: int = 20
) -> DataFrame:
    """Remove duplicate lines from ``text``, and add ``n_lines`` and ``n_removed_lines``.

    A line is removed if any earlier line in the input is within ``max_edits`` (0 or 1) insertions,
    deletions or substitutions of it. Lines are ordered by ``doc_id``, then by line number, and are
    trimmed before comparison. Lines shorter than ``min_near_chars`` characters, where one edit
    can produce a different word, only match exactly. Blank lines are kept and are not counted.

    Every row is returned, and null text stays null. Null ids sort first. Rows with the same id
    and text are treated as one document and get the same result; different texts with the same id
    are ordered by hash. Lines may have any length, the input may be empty, and other columns
    pass through unless their names collide with the output columns.
    """
    retained = _find_lines_to_keep(docs, max_edits, min_near_chars)
    joined = docs.join(retained, document_key(docs) == retained["doc"], "left")
    return with_struct_fields(
        docs, _rebuild_text(docs["text"], retained["lines"]), joined
    )


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_near_chars: int = 20
) -> DataFrame:
    """Like ``dedup_lines``, but keep the input schema and drop documents that lose every line."""

    def null_if_all_removed(result: Column) -> Column:
        n_removed = result.n_removed_lines
        return F.when(
            (n_removed == 0) | (n_removed < result.n_lines),
            make_struct(text=result.text),
        )

    retained = _find_lines_to_keep(docs, max_edits, min_near_chars)
    joined = docs.join(retained, document_key(docs) == retained["doc"], "left")
    return with_struct_fields(
        docs,
        let(_rebuild_text(docs["text"], retained["lines"]), null_if_all_removed),
        joined,
    )


def _find_lines_to_keep(
    docs: DataFrame, max_edits: int, min_near_chars: int
) -> DataFrame:
    """Return, per ``doc``, the indices of the ``lines`` that do not duplicate an earlier line."""
    if max_edits not in (0, 1):
        raise ValueError("max_edits must be 0 or 1")
    with ScratchFolder(docs.sparkSession) as scratch:
        distinct_lines = _find_first_occurrences(docs, min_near_chars)
        if max_edits:
            distinct_lines = scratch.store(distinct_lines)
            duplicates = _find_near_duplicate_lines(docs, distinct_lines, scratch)
            distinct_lines = distinct_lines.join(
                duplicates.hint("merge"), "place", "left_anti"
            )
        retained = distinct_lines.groupBy("place.doc").agg(
            F.collect_list("place.line").alias("lines")
        )
        return stored(retained).hint("merge")


def _find_first_occurrences(docs: DataFrame, min_near_chars: int) -> DataFrame:
    """Return each distinct line's first ``place`` and coarsest ``keys``, without shuffling text."""
    lines = with_columns_no_pushdown(
        docs.select("doc_id", "text"), {"doc": document_key(docs)}
    ).select("doc", F.posexplode(F.split("text", "\n")).alias("line", "raw"))
    content = F.col("content")
    keys = F.when(
        F.length(content) >= min_near_chars, _half_deletion_variants(content).key
    )
    return (
        with_columns_no_pushdown(lines, {"content": _trim_line(F.col("raw"))})
        .filter(content != "")
        .select(
            F.unhex(F.md5(content)).alias("digest"),
            _line_position(),
            keys.alias("keys"),
        )
        .groupBy("digest")
        .agg(F.min("place").alias("place"), F.any_value("keys").alias("keys"))
        .drop("digest")
    )


def _find_near_duplicate_lines(
    docs: DataFrame, distinct_lines: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Return the ``place`` of each distinct line that is one edit away from an earlier line."""
    coarse_keys = scratch.store(
        _filter_shared_keys(
            distinct_lines.select("place", F.explode("keys").alias("key"))
        )
    )
    candidates = scratch.store(_join_line_content(coarse_keys, docs))
    half_variants = candidates.select(
        "place", "keys", F.inline(_half_deletion_variants(F.col("content")))
    )
    half_variants = half_variants.filter(F.array_contains("keys", F.col("key")))
    block_variants = scratch.store(
        _filter_shared_keys(
            _refine_variants(half_variants, lambda width: F.ceil(F.sqrt(width)))
        )
    )
    char_variants = _refine_variants(block_variants, lambda _: F.lit(1)).select(
        "place", "key", "start"
    )

    aggregates = {"earliest": F.min("place"), "lines": F.count("*")}
    pairs = with_group_aggregates(
        char_variants, "key", aggregates, "place", F.col("lines") > 1
    )
    earlier_lines = candidates.select(
        F.col("place").alias("earliest"), F.col("content").alias("other")
    )
    return (
        pairs.filter(F.col("place") != F.col("earliest"))
        .join(candidates.hint("merge"), "place")
        .join(earlier_lines.hint("merge"), "earliest")
        .filter(_is_one_edit_apart(F.col("content"), F.col("other"), F.col("start")))
        .select("place")
    )


def _deletion_variants(
    text: Column,
    parent_key: Column,
    start: Column,
    block_size_fn: Callable[[Column], Column],
) -> Column:
    """Return all single-block deletions of a text as an array of (``key``, ``start``, ``gap``).

    Blocks are computed for two widths: the text's length, and its length plus one to match texts
    that are one character longer. ``block_size_fn`` maps a width to a block size. Each key hashes
    ``parent_key`` together with everything outside the gap.
    """

    def build_variants(length: Column, padding: int) -> Column:
        width = length + padding
        block_size = F.greatest(block_size_fn(width), F.lit(1)).cast("int")

        def delete_block(block_index: Column) -> Column:
            prefix_len = block_index * block_size
            suffix_len = F.greatest(width - prefix_len - block_size, F.lit(0))
            variant_key = F.xxhash64(
                parent_key,
                width,
                prefix_len,
                F.left(text, prefix_len),
                F.right(text, suffix_len),
            )
            gap = text.substr(prefix_len + 1, length - prefix_len - suffix_len)
            return make_struct(key=variant_key, start=start + prefix_len, gap=gap)

        return F.transform(
            indexes(F.ceil(width / block_size).cast("int")), delete_block
        )

    return let(
        F.length(text),
        lambda length: F.concat(build_variants(length, 0), build_variants(length, 1)),
    )


def _half_deletion_variants(line: Column) -> Column:
    return _deletion_variants(line, F.lit(0), F.lit(0), lambda width: F.ceil(width / 2))


def _refine_variants(
    variants: DataFrame, block_size_fn: Callable[[Column], Column]
) -> DataFrame:
    """Expand each variant into finer variants by splitting its gap into smaller blocks."""
    return variants.select(
        "place",
        F.inline(
            _deletion_variants(
                F.col("gap"), F.col("key"), F.col("start"), block_size_fn
            )
        ),
    )


def _filter_shared_keys(variants: DataFrame) -> DataFrame:
    """Keep only the variants whose key is shared with another line."""
    aggregates = {"lines": F.count("*")}
    shared = with_group_aggregates(
        variants, "key", aggregates, "place", F.col("lines") > 1
    )
    return shared.select(*variants.columns)


def _join_line_content(variants: DataFrame, docs: DataFrame) -> DataFrame:
    """Return one row per line in ``variants``, with its ``place``, ``keys`` and ``content``."""
    candidates_by_doc = (
        variants.groupBy("place")
        .agg(F.collect_list("key").alias("keys"))
        .groupBy("place.doc")
        .agg(F.collect_list(F.struct("place", "keys")).alias("wanted"))
    )

    def add_content(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda entry: entry.withField(
                "content", _trim_line(lines[entry.place.line])
            ),
        )

    texts = docs.select(document_key(docs).alias("doc"), "text").join(
        candidates_by_doc.hint("merge"), "doc"
    )
    lines = texts.select(F.inline(let(F.split("text", "\n"), add_content)))
    return lines.dropDuplicates(["place"])


def _is_one_edit_apart(line: Column, other: Column, gap_start: Column) -> Column:
    """Verify the edit distance on the actual text, since hash keys can collide.

    ``levenshtein`` takes quadratic time even with a threshold. A common prefix or suffix does not
    change the distance, so only the characters around the gap are passed to it.
    """
    prefix_len = F.greatest(gap_start - _MARGIN, F.lit(0))
    suffix_len = F.greatest(
        F.least(F.length(line), F.length(other)) - gap_start - _MARGIN, F.lit(0)
    )
    substrings = [
        text.substr(prefix_len + 1, F.length(text) - prefix_len - suffix_len)
        for text in (line, other)
    ]
    return (
        (F.left(line, prefix_len) == F.left(other, prefix_len))
        & (F.right(line, suffix_len) == F.right(other, suffix_len))
        & (F.levenshtein(*substrings, 1) >= 0)
    )


def _rebuild_text(text: Column, retained_indices: Column) -> Column:
    """Rebuild a text from its blank lines and the lines listed in ``retained_indices``."""
    retained_indices = F.coalesce(retained_indices, F.array())

    def build_result(lines: Column, blank_indices: Column) -> Column:
        output_lines = F.transform(
            F.sort_array(F.concat(retained_indices, blank_indices)), lambda i: lines[i]
        )
        n_lines = (F.size(lines) - F.size(blank_indices)).cast("long")
        return make_struct(
            text=F.when(text.isNotNull(), F.concat_ws("\n", output_lines)),
            n_lines=n_lines,
            n_removed_lines=n_lines - F.size(retained_indices),
        )

    def rebuild_from_lines(lines: Column) -> Column:
        blank_indices = F.filter(
            indexes(F.size(lines)), lambda i: _trim_line(lines[i]) == ""
        )
        return let(
            blank_indices, lambda blank_indices: build_result(lines, blank_indices)
        )

    return let(F.split(F.coalesce(text, F.lit("")), "\n"), rebuild_from_lines)


def _line_position() -> Column:
    return F.struct("doc", "line").alias("place")


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_LINE_WHITESPACE))
