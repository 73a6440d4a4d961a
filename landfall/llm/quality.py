"""Threshold-based text quality rules, compiled into a single projection of built-in functions.

The ratios follow Rae et al., "Scaling Language Models" (2021). Evaluation requires no shuffle and no Python UDFs.
"""

import operator
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    concat_ws,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from landfall.llm.columns import columns_except, let, text_or_empty

REPEAT_WINDOW = 8

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = "[#*$%&|<>]"
_BULLET_LINE = r"\A\s*+[-*•‣◦]\s"
_ELLIPSIS_LINE = r"(?:\.\.\.|…)\s*+\z"

# The most common function words in English, French, German and Spanish.
STOP_WORDS = {
    "en": "a an and are as at be by for from have he i in is it not of on or that the this to was we with you",
    "fr": "au avec ce dans de des du en est et il la le les ne par pas pour que qui se sur un une à",
    "de": "auf das dem den der des die ein eine es für im in ist mit nicht sich sie und von zu",
    "es": "a al con de del el en es la las lo los no para por que se su un una y",
}
ALL_STOP_WORDS = frozenset(" ".join(STOP_WORDS.values()).split())


@dataclass(frozen=True)
class QualityRule:
    """Bounds on a count, or on its percentage of the `per` count, applied to texts with at least `from_words` words."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    from_words: int = 0

    def is_broken(self, counts: Column | DataFrame) -> Column:
        """Return whether the counts violate the bounds. Ratios are cross-multiplied, so 0/0 passes."""
        value, scale = (
            (counts[self.count] * 100, counts[self.per])
            if self.per
            else (counts[self.count], lit(1))
        )
        bounds = ((operator.lt, self.least), (operator.gt, self.most))
        violations = [
            compare(value, scale * bound)
            for compare, bound in bounds
            if bound is not None
        ]
        return (counts["n_words"] >= self.from_words) & reduce(
            operator.or_, violations, lit(False)
        )


BASE_RULES = (
    QualityRule("too_short", "n_words", least=20),
    QualityRule("repeated_passages", "n_repeat_words", per="n_words", most=30),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", least=250, most=1200),
    QualityRule("symbols", "n_symbols", per="n_words", most=15),
    QualityRule(
        "few_stop_words", "n_stop_words", per="n_words", least=2, from_words=50
    ),
    QualityRule("doubled_words", "n_doubled_words", per="n_words", most=40),
    QualityRule("duplicate_lines", "n_dup_lines", per="n_lines", most=50),
    QualityRule(
        "bullet_lines", "n_bullet_lines", per="n_lines", most=90, from_words=50
    ),
    QualityRule(
        "ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=50, from_words=50
    ),
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_stop_words",
    "n_doubled_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = ALL_STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Add `COUNT_COLUMNS`, `broken_rules` (the names of failed rules) and `kept` (true if no rule failed).

    Counts cover the full text, with no length limit. A null or blank text has no words or lines, and duplicate rows get
    the same result. Existing columns with these names are replaced, and empty input produces empty output.
    """
    passthrough = struct(
        *columns_except(docs, (*COUNT_COLUMNS, "broken_rules", "kept"))
    ).alias("row")
    # A generator prevents the optimizer from inlining the count expressions into every column and filter using them.
    with_counts = docs.select(
        passthrough, inline(array(text_counts(text_or_empty(text_col), stop_words)))
    )
    failed = array_compact(
        array(*(when(rule.is_broken(with_counts), rule.name) for rule in rules))
    )
    result_cols = failed.cast("array<string>").alias("broken_rules"), _passes_rules(
        with_counts, rules
    ).alias("kept")
    return with_counts.select("row.*", *COUNT_COLUMNS, *result_cols)


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = ALL_STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `evaluate_quality` would mark as `kept`, with the input columns unchanged."""
    return docs.filter(
        let(
            text_counts(text_or_empty(text_col), stop_words),
            lambda counts: _passes_rules(counts, rules),
        )
    )


def text_counts(text: Column, stop_words: Collection[str] = ALL_STOP_WORDS) -> Column:
    """Compute a struct of `COUNT_COLUMNS` for a non-null text.

    Words are delimited by ASCII whitespace, and blank lines are ignored. A doubled word equals the previous word, a
    duplicate line equals any earlier line, and a repeat word belongs to an 8-gram that occurs more than once.
    """

    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(sorted(stop_words)))
            ),
            "n_doubled_words": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(_BULLET_LINE))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.rlike(_ELLIPSIS_LINE))
            ),
        }
        return struct(
            *(counts[name].cast("bigint").alias(name) for name in COUNT_COLUMNS)
        )

    all_words = regexp_extract_all(text, lit(_WORD), 0)
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
    return let(
        struct(all_words.alias("words"), non_blank_lines.alias("lines")), compute_counts
    )


def _passes_rules(counts: Column | DataFrame, rules: Sequence[QualityRule]) -> Column:
    return reduce(operator.and_, (~rule.is_broken(counts) for rule in rules), lit(True))


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated windows. A hash prefilter rules out most texts; the rest are compared as strings."""
    starts = sequence(lit(1), size(words) - (REPEAT_WINDOW - 1))

    def may_repeat(word_hashes: Column) -> Column:
        window_hashes = transform(
            starts, lambda start: xxhash64(F.slice(word_hashes, start, REPEAT_WINDOW))
        )
        return size(array_distinct(window_hashes)) < size(starts)

    def build_window(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("text"),
            start.alias("start"),
        )

    is_candidate = (size(words) > REPEAT_WINDOW) & let(
        transform(words, lambda word: xxhash64(word)), may_repeat
    )
    repeated_starts = let(
        sort_array(transform(starts, build_window)), _repeated_window_starts
    )
    return when(is_candidate, let(repeated_starts, _count_covered_words)).otherwise(0)


def _repeated_window_starts(windows: Column) -> Column:
    """Return the start positions of duplicate windows in ascending order. `windows` must be sorted by text."""

    def is_duplicate(window: Column, i: Column) -> Column:
        return window["text"].isin(
            get(windows, i - 1)["text"], get(windows, i + 1)["text"]
        )

    return sort_array(F.filter(windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at `starts` (sorted ascending), counting overlaps only once."""
    increments = transform(
        starts, lambda start, i: F.least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)
