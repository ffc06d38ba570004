"""Heuristic quality rules, with results stored in a ledger as a failure bitmask per document.

``build_ledger`` scans each text once and records its metrics and one bit per failed rule.
Everything else operates on that bitmask: a policy is a pair of masks, so changing it, comparing
versions or ablating a rule never rescans the text. Implemented entirely in Spark SQL.
"""

from __future__ import annotations

import operator
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from enum import IntFlag
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotworth.functions.columns import aggregate_and_unpivot
from lotworth.llm.blocklist import count_blocked_words
from lotworth.llm.frames import indexes, let, make_struct, with_struct_fields

REPEAT_WINDOW = 5

_WHITESPACE = r"\x20\x09-\x0D"
_SYMBOLS = "[#*$%&|<>]"


class Rule(IntFlag):
    """Bit flag for each rule. Stored ledgers depend on these, so new rules must use new bits."""

    FEW_WORDS = 1 << 0
    REPEATED_PASSAGES = 1 << 1
    MANY_SYMBOLS = 1 << 2
    REPEATED_LINES = 1 << 3
    ODD_WORD_LENGTH = 1 << 4
    FEW_LETTERS = 1 << 5
    SHORT_LINES = 1 << 6
    SHOUTING = 1 << 7
    STUTTERING = 1 << 8
    BLOCKED_WORDS = 1 << 9


BASE_RULES = Rule.FEW_WORDS | Rule.REPEATED_PASSAGES


@dataclass(frozen=True)
class Policy:
    """Keeps a document that fails no ``fatal`` rule and at most ``tolerance`` ``minor`` rules."""

    version: str
    fatal: Rule
    minor: Rule = Rule(0)
    tolerance: int = 0

    def keeps(self, failed_rules: Column) -> Column:
        minor_failures = F.bit_count(failed_rules.bitwiseAND(int(self.minor)))
        return ~fails_any(failed_rules, self.fatal) & (minor_failures <= self.tolerance)

    def without(self, rules: Rule) -> Policy:
        return replace(self, fatal=self.fatal & ~rules, minor=self.minor & ~rules)


_JUNK_RULES = (
    BASE_RULES
    | Rule.MANY_SYMBOLS
    | Rule.SHOUTING
    | Rule.STUTTERING
    | Rule.BLOCKED_WORDS
)
_STRUCTURE_RULES = (
    Rule.REPEATED_LINES | Rule.ODD_WORD_LENGTH | Rule.FEW_LETTERS | Rule.SHORT_LINES
)

BASE_POLICY = Policy("base-1", BASE_RULES)
STRICT_POLICY = Policy("strict-2", _JUNK_RULES | _STRUCTURE_RULES)
# Poetry, tables and refrains each fail one structure rule, so a single failure is tolerated.
DEFAULT_POLICY = Policy("default-2", _JUNK_RULES, _STRUCTURE_RULES, tolerance=1)
POLICIES = (BASE_POLICY, DEFAULT_POLICY, STRICT_POLICY)


def build_ledger(docs: DataFrame, blocklist: Collection[str] = ()) -> DataFrame:
    """Add text metric columns and ``failed_rules``, a bitmask of the rules each text fails.

    Words are split on ASCII whitespace, and blank lines are ignored. The metrics are ``n_words``;
    ``word_chars`` (code points in words); ``n_symbols``; ``n_letters``; ``n_capitals``;
    ``n_lines``; ``n_dup_lines`` (duplicates of an earlier line); ``n_stutters`` (words equal to
    the previous word); ``n_repeat_words`` (words covered by a 5-gram that occurs more than once
    in the text); and ``n_blocked_words`` (letter sequences found in ``blocklist``).

    Each row is evaluated in full and independently, without a shuffle, so ids and duplicate rows
    have no effect. Null text is treated as empty: all metrics are 0 and only ``FEW_WORDS`` fails.
    The input may be empty. Other columns pass through unless they share an output column's name.
    """
    return with_struct_fields(docs, _ledger_entry(docs["text"], blocklist))


def fails_any(failed_rules: Column, rules: Rule) -> Column:
    return failed_rules.bitwiseAND(int(rules)) != 0


def apply_policy(ledger: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add a boolean ``kept`` column and a ``policy`` column with the applied policy's version."""
    is_kept = policy.keeps(ledger["failed_rules"])
    return ledger.withColumns({"kept": is_kept, "policy": F.lit(policy.version)})


def drop_rejected(
    docs: DataFrame, policy: Policy = DEFAULT_POLICY, blocklist: Collection[str] = ()
) -> DataFrame:
    """Return the rows that pass the policy, unchanged."""
    return docs.filter(
        let(_ledger_entry(docs["text"], blocklist).failed_rules, policy.keeps)
    )


def ablate(
    ledger: DataFrame,
    policies: Sequence[Policy] = POLICIES,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Report each rule's impact under each policy, overall or grouped by ``group_cols``.

    ``n_failed`` documents fail the ``rule``, and all of them also fail the ``implied_rules``.
    The policy keeps ``n_kept`` documents; without the rule it would keep ``n_regained`` more,
    containing ``words_regained`` words. Only the counts per distinct bitmask are shuffled.
    """
    bitmask_counts = ledger.groupBy(*group_cols, "failed_rules").agg(
        F.count("*").alias("_docs"), F.sum("n_words").alias("_words")
    )

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(col_name))), F.lit(0))

    def build_ablation_metrics(policy: Policy, rule: Rule) -> dict[str, Column]:
        bitmask = F.col("failed_rules")
        fails_rule = fails_any(bitmask, rule)
        is_kept = policy.keeps(bitmask)
        is_regained = policy.without(rule).keeps(bitmask) & ~is_kept
        return {
            "policy": F.lit(policy.version),
            "rule": F.lit(rule.name.lower()),
            "n_failed": sum_if("_docs", fails_rule),
            "implied_rules": F.bit_and(
                F.when(fails_rule, bitmask.bitwiseXOR(int(rule)))
            ),
            "n_kept": sum_if("_docs", is_kept),
            "n_regained": sum_if("_docs", is_regained),
            "words_regained": sum_if("_words", is_regained),
        }

    return aggregate_and_unpivot(
        bitmask_counts,
        [build_ablation_metrics(p, rule) for p in policies for rule in Rule],
        group_cols,
    )


def _ledger_entry(text: Column, blocklist: Collection[str]) -> Column:
    text = F.coalesce(text, F.lit(""))
    tokenized = make_struct(
        words=F.array_remove(F.split(text, f"[{_WHITESPACE}]"), ""),
        lines=F.filter(
            F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE}]")
        ),
    )

    def with_failed_rules(metrics: Column) -> Column:
        bits = [
            failed.cast("long") * int(rule)
            for rule, failed in _rule_failure_conditions(metrics).items()
        ]
        return metrics.withField("failed_rules", reduce(operator.add, bits))

    metrics = let(
        tokenized,
        lambda parts: _compute_text_metrics(text, parts.words, parts.lines, blocklist),
    )
    return let(metrics, with_failed_rules)


def _compute_text_metrics(
    text: Column, words: Column, lines: Column, blocklist: Collection[str]
) -> Column:
    consecutive_duplicates = F.filter(
        words, lambda word, i: word == F.get(words, i - 1)
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOLS)),
        "n_letters": F.length(text)
        - F.length(F.regexp_replace(text, r"[\p{L}\p{M}]+", "")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_stutters": F.size(consecutive_duplicates),
        "n_repeat_words": _count_repeated_words(words),
        "n_blocked_words": count_blocked_words(text, blocklist),
    }
    return make_struct(**{name: count.cast("long") for name, count in counts.items()})


def _rule_failure_conditions(metrics: Column) -> dict[Rule, Column]:
    """Return each rule's failure condition. Integer arithmetic keeps ratio thresholds exact."""
    n_words = metrics.n_words
    n_chars = metrics.word_chars
    n_lines = metrics.n_lines
    return {
        Rule.FEW_WORDS: n_words < 10,
        Rule.REPEATED_PASSAGES: 100 * metrics.n_repeat_words > 20 * n_words,
        Rule.MANY_SYMBOLS: 100 * metrics.n_symbols > 10 * n_words,
        Rule.REPEATED_LINES: 100 * metrics.n_dup_lines > 30 * n_lines,
        Rule.ODD_WORD_LENGTH: ~n_chars.between(3 * n_words, 10 * n_words),
        Rule.FEW_LETTERS: 100 * metrics.n_letters < 60 * n_chars,
        Rule.SHORT_LINES: n_words < 3 * n_lines,
        Rule.SHOUTING: 100 * metrics.n_capitals > 60 * metrics.n_letters,
        Rule.STUTTERING: 100 * metrics.n_stutters > 30 * n_words,
        # A single blocked word, or a few in a long text, may be a quotation.
        Rule.BLOCKED_WORDS: 200 * metrics.n_blocked_words
        > F.greatest(n_words, F.lit(200)),
    }


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Most texts have none and skip the sort."""
    ngrams = F.transform(
        indexes(F.size(words) - REPEAT_WINDOW + 1),
        lambda start: F.concat_ws(
            " ", *[words[start + offset] for offset in range(REPEAT_WINDOW)]
        ),
    )

    def count_repeated(ngrams: Column) -> Column:
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return F.when(all_distinct, 0).otherwise(
            let(_duplicate_positions(ngrams), _count_covered_words)
        )

    return let(ngrams, count_repeated)


def _duplicate_positions(values: Column) -> Column:
    """Return the ascending positions of all duplicated values. Sorting makes them adjacent."""

    def filter_adjacent_duplicates(pairs: Column) -> Column:
        return F.filter(
            pairs,
            lambda pair, i: pair.value.isin(
                [F.get(pairs, i + offset).value for offset in (-1, 1)]
            ),
        )

    pairs = F.transform(
        values, lambda value, i: F.struct(value.alias("value"), i.alias("place"))
    )
    return F.sort_array(let(F.sort_array(pairs), filter_adjacent_duplicates).place)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted ``starts``, counting overlaps once."""
    word_counts = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(word_counts, F.lit(0), lambda acc, x: acc + x)
