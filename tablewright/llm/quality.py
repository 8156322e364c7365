"""Rule-based quality filtering: a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from tablewright.llm.expressions import WHITE_SPACE, let, split_words
from tablewright.settings import require_choice

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    *"the be to of and that have with a in is it for was on as".split(),
    *"der die das und den von zu mit nicht ist des sich dem ein eine auf für".split(),
    *"de la le et les en un une du que est pour dans".split(),
    *"el y los las del se por con una para no".split(),
)
SYMBOL = "[#*$%&|<>]"
REPEAT_WINDOW = 3


def _ratio(numerator: str, denominator: str) -> Callable[[Column], Column]:
    return lambda counts: coalesce(
        try_divide(counts[numerator], counts[denominator]), lit(0.0)
    )


SIGNALS: Mapping[str, Callable[[Column], Column]] = {
    "word_count": lambda counts: counts["n_words"],
    "mean_word_length": _ratio("word_chars", "n_words"),
    "symbols_per_word": _ratio("n_symbols", "n_words"),
    "alphabetic_word_share": _ratio("n_alphabetic_words", "n_words"),
    "stop_word_share": _ratio("n_stop_words", "n_words"),
    "repeated_word_share": _ratio("n_repeat_words", "n_words"),
    "duplicate_line_share": _ratio("n_dup_lines", "n_lines"),
    "bullet_line_share": _ratio("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": _ratio("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """Inclusive bounds that one of the ``SIGNALS`` must satisfy for a text to pass."""

    signal: str
    at_least: float = float("-inf")
    at_most: float = float("inf")

    def __post_init__(self) -> None:
        require_choice(self, signal=SIGNALS)

    def admits(self, value: Column) -> Column:
        return value.between(self.at_least, self.at_most)


THRESHOLDS = (
    Threshold("word_count", at_least=50),
    Threshold("mean_word_length", at_least=3, at_most=12),
    Threshold("symbols_per_word", at_most=0.1),
    Threshold("alphabetic_word_share", at_least=0.8),
    Threshold("stop_word_share", at_least=0.02),
    Threshold("repeated_word_share", at_most=0.5),
    Threshold("duplicate_line_share", at_most=0.3),
    Threshold("bullet_line_share", at_most=0.9),
    Threshold("ellipsis_line_share", at_most=0.3),
)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once. Sorting makes duplicate n-grams adjacent."""

    def build_ngram(word: Column, position: Column) -> Column:
        next_words = (
            get(words, position + offset) for offset in range(1, REPEAT_WINDOW)
        )
        return struct(
            concat_ws(" ", word, *next_words).alias("wording"), position.alias("place")
        )

    def count_covered(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["wording"].isin(
                get(ngrams, index - 1)["wording"], get(ngrams, index + 1)["wording"]
            )

        starts = F.filter(ngrams, is_duplicate)["place"]
        return size(
            array_distinct(
                flatten(transform(starts, lambda p: sequence(p, p + REPEAT_WINDOW - 1)))
            )
        )

    # The trailing n-grams are incomplete. Each has a unique length, so none can be a duplicate.
    return let(sort_array(transform(words, build_ngram)), count_covered)


def text_counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of the counts used by ``SIGNALS``. Lines are split on line feeds; blank lines are ignored."""
    text = coalesce(text, lit(""))

    def filter_matching(strings: Column, pattern: str) -> Column:
        return F.filter(strings, lambda value: value.rlike(pattern))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_alphabetic_words": regexp_count(text, lit(rf"\p{{L}}[^{WHITE_SPACE}]*")),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(*stop_words))
            ),
            "n_lines": size(lines),
            "n_bullet_lines": size(filter_matching(lines, r"^\s*[-*•‣◦▪]")),
            "n_ellipsis_lines": size(filter_matching(lines, r"(?:\.\.\.|…)\s*$")),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    lines = filter_matching(split(text, "\n"), f"[^{WHITE_SPACE}]")
    return let(
        array(split_words(text), lines),
        lambda arrays: build_counts(arrays[0], arrays[1]),
    )


def quality_verdict(
    text: Column,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """Return a struct of a text's ``counts``, ``signals`` and ``failed``, the names of out-of-bounds signals."""

    def evaluate_thresholds(counts: Column) -> Column:
        signals = {
            name: compute_signal(counts) for name, compute_signal in SIGNALS.items()
        }
        failed = [
            when(~rule.admits(signals[rule.signal]), rule.signal) for rule in thresholds
        ]
        return struct(
            counts.alias("counts"),
            struct(*(value.alias(name) for name, value in signals.items())).alias(
                "signals"
            ),
            array_compact(array(failed).cast("array<string>")).alias("failed"),
        )

    return let(text_counts(text, stop_words), evaluate_thresholds)


def assess_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, all counts and signals, the ``failed`` signals, and ``kept`` (true if none failed).

    Each row is evaluated independently on its full text, with no shuffle, so streaming input is supported. Null text is
    treated as empty, and a ratio with a zero denominator is 0.
    """
    # Using a generator evaluates the expression once per row, regardless of downstream filters and projections.
    assessed = docs.select(
        "doc_id", inline(array(quality_verdict(col("text"), thresholds, stop_words)))
    )
    return assessed.select(
        "doc_id", "counts.*", "signals.*", "failed", (size("failed") == 0).alias("kept")
    )


def drop_low_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows of ``docs`` that pass every threshold."""
    return docs.filter(
        size(quality_verdict(col("text"), thresholds, stop_words)["failed"]) == 0
    )
