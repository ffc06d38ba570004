"""Format conversations as training windows that fit a token budget, with a loss mask.

Window boundaries come from prefix sums of token counts and always fall between turns. Each window
starts with the conversation's system turn and a few turns of history. These repeated turns are
masked, so each assistant message contributes to the loss exactly once. Implemented in Spark SQL.

A turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. To
prevent special token injection, a backslash is inserted after each ``<`` that is followed by ``|``
or a backslash, and roles are percent-encoded. ``parse_turns`` reverses both.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotworth.llm.frames import indexes, let, integer_divide, make_struct
from lotworth.llm.groups import with_group_position

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Per-turn overhead: two special tokens, the role and two newlines.
TEMPLATE_TOKENS = 5
# A row holds at most one segment of a conversation, so windows also end at segment boundaries.
SEGMENT_TURNS = 256

_LAST_BLOCK = 2**63 - 1


def rough_token_count(text: Column) -> Column:
    """Estimate the token count without a tokenizer, assuming three bytes per token."""
    return F.ceil(F.octet_length(text) / 3)


def format_conversations(
    turns: DataFrame,
    budget: int = 2048,
    history_turns: int = 2,
    count_tokens: Callable[[Column], Column] = rough_token_count,
    learn_to_stop: bool = False,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per window.

    Each window has ``conv_id``, ``first_turn`` (the position of its first new turn), ``text``,
    ``n_tokens``, ``repeated_turns`` (the number of leading turns repeated as context) and
    ``loss_spans`` (the zero-based start and length, in code points, of each new assistant message).
    With ``learn_to_stop``, each span also includes the end-of-turn token.

    A "system" turn is pinned to every window only if it is the first turn. Up to ``history_turns``
    earlier turns are repeated if they fit. Turns are never truncated: one that exceeds ``budget``
    even without history gets its own oversized window, detectable from ``n_tokens``. For exact
    counts, pass ``count_tokens=lambda text: F.size(tokenizer.encode(text))``.

    Null roles and texts are treated as empty. Null turn numbers sort last, and ties are broken by
    role and text. Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input yields no windows.
    """
    segments_df = format_segments(
        turns, budget, history_turns, count_tokens, learn_to_stop
    )
    return segments_df.select("conv_id", F.inline("windows"))


def format_segments(
    turns: DataFrame,
    budget: int = 2048,
    history_turns: int = 2,
    count_tokens: Callable[[Column], Column] = rough_token_count,
    learn_to_stop: bool = False,
) -> DataFrame:
    """Return the rows of ``format_conversations`` as one ordered ``windows`` array per segment.

    If ``is_whole`` is true, the segment covers its entire ``conv_id``, so per-conversation work on
    it needs no further shuffle. Filters on that column are pushed down ahead of formatting.
    """
    if not 0 <= history_turns < SEGMENT_TURNS:
        raise ValueError(f"history_turns must be 0 to {SEGMENT_TURNS - 1}")

    def build_windows(turns: Column) -> Column:
        spans = _window_spans(
            turns, F.col("segment") * SEGMENT_TURNS, budget, history_turns
        )
        return F.transform(
            spans, lambda span: _format_window(turns, span, learn_to_stop)
        )

    segments_df = _build_segments(_number_turns(turns, count_tokens), history_turns)
    windows = let(F.sort_array("turns"), build_windows)
    return segments_df.select("conv_id", "is_whole", windows.alias("windows"))


def parse_turns(text: Column) -> Column:
    """Parse formatted text into the ``role`` and original ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        body = turn.substr(
            F.length(role) + 2, F.length(turn) - F.length(role) - 1 - len(TURN_END)
        )
        return make_struct(role=F.url_decode(role), text=_unescape_special_tokens(body))

    return F.transform(
        F.array_remove(F.split(text, re.escape(TURN_START)), ""), parse_turn
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return a window's training target: the text of its loss spans, unescaped and concatenated."""
    parts = F.transform(
        loss_spans,
        lambda s: _unescape_special_tokens(text.substr(s.start + 1, s.length)),
    )
    return F.concat_ws("", parts)


def _escape_special_tokens(text: Column) -> Column:
    escaped = F.replace(text, F.lit("<\\"), F.lit("<\\\\"))
    return F.replace(escaped, F.lit("<|"), F.lit("<\\|"))


def _unescape_special_tokens(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def _number_turns(
    turns: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Number each conversation's turns block by block and pack each into an ``entry`` struct."""
    filled_cols = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    block = F.coalesce(F.floor(F.col("turn") / SEGMENT_TURNS), F.lit(_LAST_BLOCK))
    filled_df = turns.select("conv_id", "turn", *filled_cols)
    numbered_df = with_group_position(
        filled_df, F.struct("conv_id"), block, ["turn", "role", "text"]
    )
    body = _escape_special_tokens(F.col("text"))
    entry = make_struct(
        position=F.col("position"),
        is_pinned=(F.col("position") == 0) & (F.col("role") == "system"),
        is_target=F.col("role") == "assistant",
        head=F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n")),
        body=body,
        tokens=count_tokens(body).cast("long") + TEMPLATE_TOKENS,
    )
    return numbered_df.withColumn("entry", entry)


def _build_segments(numbered_df: DataFrame, history_turns: int) -> DataFrame:
    """Collect the ``turns`` of each ``segment``, including the system turn and preceding history.

    A conversation that fits in one small block is already co-located in a single partition. Only
    the others are shuffled a second time.
    """
    position = F.col("position")
    size = F.col("group_size")
    is_short = (size == F.col("block_size")) & (size <= SEGMENT_TURNS)
    turns = F.collect_list("entry").alias("turns")
    short_df = numbered_df.filter(is_short).groupBy("group", "block").agg(turns)
    short_df = short_df.withColumns({"segment": F.lit(0), "is_whole": F.lit(True)})

    last_use = F.when(F.col("entry.is_pinned"), size).otherwise(
        position + history_turns
    )
    first_segment, last_segment = (
        integer_divide(pos, SEGMENT_TURNS)
        for pos in (position, F.least(last_use, size - 1))
    )
    long_df = numbered_df.filter(~is_short).withColumn(
        "segment", F.explode(F.sequence(first_segment, last_segment))
    )
    long_df = (
        long_df.groupBy("group", "segment")
        .agg(turns)
        .withColumn("is_whole", F.lit(False))
    )
    columns = ["group.conv_id", "segment", "is_whole", "turns"]
    return short_df.select(columns).union(long_df.select(columns))


def _window_spans(
    turns: Column, first_position: Column, budget: int, history_turns: int
) -> Column:
    """Compute each window's turn indexes: ``history`` start, ``first`` new turn and ``stop``."""
    num_turns = F.size(turns)
    num_pinned = turns[0].is_pinned.cast("int")
    start = F.greatest(
        F.size(F.filter(turns, lambda t: t.position < first_position)), num_pinned
    )

    def build_spans(token_offsets: Column) -> Column:
        def fits_budget(first: Column, last: Column) -> Column:
            return (
                token_offsets[num_pinned]
                + F.get(token_offsets, last + 1)
                - token_offsets[first]
                <= budget
            )

        def find_history_start(first: Column) -> Column:
            candidates = F.sequence(
                F.greatest(first - history_turns, num_pinned), first
            )
            return F.array_min(
                F.filter(
                    candidates, lambda idx: (idx == first) | fits_budget(idx, first)
                )
            )

        def assign_turn(spans: Column, idx: Column) -> Column:
            with_new_span = F.array_append(
                spans, make_struct(history=find_history_start(idx), first=idx)
            )
            return F.when(
                fits_budget(F.element_at(spans, -1).history, idx), spans
            ).otherwise(with_new_span)

        def with_stops(spans: Column) -> Column:
            stops = F.array_append(F.slice(spans.first, 2, num_turns), num_turns)
            return F.zip_with(
                spans, stops, lambda span, stop: span.withField("stop", stop)
            )

        remaining_indexes = F.filter(indexes(num_turns), lambda idx: idx > start)
        initial_spans = F.array(
            make_struct(history=find_history_start(start), first=start)
        )
        return F.aggregate(remaining_indexes, initial_spans, assign_turn, with_stops)

    return let(_prefix_sums(turns.tokens), build_spans)


def _format_window(turns: Column, span: Column, learn_to_stop: bool) -> Column:
    num_pinned = turns[0].is_pinned.cast("int")
    first_turn = F.get(turns, span.first).position
    is_first_window = F.coalesce(first_turn == num_pinned, F.lit(True))
    num_repeated = F.when(is_first_window, 0).otherwise(
        num_pinned + span.first - span.history
    )

    def render_turn(turn: Column) -> Column:
        return F.concat(turn.head, turn.body, F.lit(TURN_END))

    def build_loss_spans(window_turns: Column, offsets: Column) -> Column:
        def to_loss_span(turn: Column, idx: Column) -> Column:
            length = F.length(turn.body) + (
                len(TURN_END.rstrip()) if learn_to_stop else 0
            )
            body_span = make_struct(
                start=offsets[idx] + F.length(turn.head), length=length
            )
            return F.when(turn.is_target & (idx >= num_repeated), body_span)

        return F.array_compact(F.transform(window_turns, to_loss_span))

    def build_window(window_turns: Column) -> Column:
        offsets = _prefix_sums(
            F.transform(window_turns, lambda turn: F.length(render_turn(turn)))
        )
        return make_struct(
            first_turn=F.when(is_first_window, 0).otherwise(first_turn),
            text=F.concat_ws("", F.transform(window_turns, render_turn)),
            n_tokens=F.element_at(_prefix_sums(window_turns.tokens), -1),
            repeated_turns=num_repeated,
            loss_spans=let(
                offsets.cast("array<int>"),
                lambda offsets: build_loss_spans(window_turns, offsets),
            ),
        )

    span_turns = F.slice(turns, span.history + 1, span.stop - span.history)
    return let(F.concat(F.slice(turns, 1, num_pinned), span_turns), build_window)


def _prefix_sums(values: Column) -> Column:
    """Return the cumulative sums of ``values``, with a leading 0."""

    def append_sum(acc: Column, value: Column) -> Column:
        return F.array_append(acc, F.element_at(acc, -1) + value)

    return F.aggregate(values, F.array(F.lit(0).cast("long")), append_sum)
