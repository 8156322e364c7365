"""Finding credentials through a trigram inverted index, with built-in functions only.

Each rule's pattern is turned into a Boolean query over trigrams. The postings of those trigrams are intersected per
document, and a pattern runs only on the documents that satisfy its query. Rules without a mandatory trigram run on all.
"""

from __future__ import annotations

import operator
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from tablewright.llm.expressions import let, prefix_scan
from tablewright.llm.trigram_queries import (
    MATCH_ALL,
    AllOf,
    Query,
    trigram_query,
    trigrams_in,
)
from tablewright.runtime import unique_name

_SPANS_SCHEMA = "array<struct<start: int, rule: int, kind: string, end: int, byte_start: int, byte_end: int>>"


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: the leftmost, non-overlapping matches of a Java pattern that never matches the empty string.

    A match whose ``group`` has fewer than ``min_length`` characters is dropped, but still uses up its text.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        2,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)
# The published shapes of common keys and tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,40}-----",
    ),
    SecretRule("github_token", "gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", "AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe_key", "[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_login", r"://[\w.%-]++:[\w.%!$*+=-]++@"),
)
RULES = GENERIC_RULES + FORMAT_RULES


def _posting_key() -> Column:
    """Rows that share a key share their postings, which can only add candidates."""
    return xxhash64("doc_id", "text")


def build_trigram_index(
    docs: DataFrame, vocabulary: Collection[str] | None = None
) -> DataFrame:
    """The postings ``trigram`` and ``document`` of the lower-cased texts, for the trigrams in ``vocabulary``.

    Without one, all printable ASCII trigrams are indexed. Such an index can be stored and serves any later rules.
    """
    lowered = lower("text")
    if vocabulary is None:
        present = array_distinct(
            regexp_extract_all(lowered, lit(r"(?=([\x20-\x7E]{3}))"), 1)
        )
    else:
        wanted = lit(sorted(vocabulary)).cast("array<string>")
        present = let(
            lowered,
            lambda text: F.filter(wanted, lambda trigram: text.contains(trigram)),
        )
    return docs.select(_posting_key().alias("document"), "text").select(
        explode(present).alias("trigram"), "document"
    )


def _matches_trigram_query(trigrams: Column, query: Query) -> Column:
    if isinstance(query, str):
        return array_contains(trigrams, query)
    parts = [_matches_trigram_query(trigrams, part) for part in query.parts]
    return reduce(operator.and_ if isinstance(query, AllOf) else operator.or_, parts)


def _candidates(
    docs: DataFrame, queries: dict[int, Query], index: DataFrame | None
) -> DataFrame:
    """``document`` and the numbers of the ``rules`` whose queries it satisfies."""
    vocabulary = sorted(set().union(*map(trigrams_in, queries.values())))
    postings = (
        build_trigram_index(docs, vocabulary)
        if index is None
        else index.filter(col("trigram").isin(vocabulary))
    )
    found = postings.groupBy("document").agg(collect_set("trigram").alias("trigrams"))
    passed = [
        when(_matches_trigram_query(col("trigrams"), query), number)
        for number, query in queries.items()
    ]
    rules = array_compact(array(passed).cast("array<int>"))
    return found.select("document", rules.alias("rules")).filter(F.size("rules") > 0)


def _find_rule_spans(text: Column, rule: SecretRule, number: int) -> Column:
    """One rule's spans. Offsets are the running lengths of the matches and of the gaps before them."""

    def place(parts: Column) -> Column:
        gaps = parts[0]
        matches = parts[1]
        groups = parts[2]
        ends = [
            prefix_scan(
                transform(matches, lambda match, i: size(gaps[i]) + size(match)),
                operator.add,
            )
            for size in (length, octet_length)
        ]

        def span(match: Column, end: Column, byte_end: Column) -> Column:
            return struct(
                end - length(match),
                lit(number),
                lit(rule.kind),
                end,
                byte_end - octet_length(match),
                byte_end,
            )

        spans = let(
            array(ends),
            lambda e: transform(
                matches, lambda match, i: span(match, e[0][i], e[1][i])
            ),
        )
        return F.filter(spans, lambda _, i: length(groups[i]) >= rule.min_length).cast(
            _SPANS_SCHEMA
        )

    pattern = lit(rule.pattern)
    extracted = (regexp_extract_all(text, pattern, group) for group in (0, rule.group))
    return when(
        text.rlike(rule.pattern), let(array(split(text, pattern), *extracted), place)
    )


def _with_spans(
    docs: DataFrame, name: str, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """``docs`` with the further column ``name``: all spans, by start and then by rule."""
    queries = {number: trigram_query(rule.pattern) for number, rule in enumerate(rules)}
    indexed = {number: query for number, query in queries.items() if query != MATCH_ALL}
    key = unique_name("document")
    joined = docs.join(
        _candidates(docs, indexed, index).toDF(key, name),
        _posting_key() == col(key),
        "left",
    )
    found = []
    for number, rule in enumerate(rules):
        spans = _find_rule_spans(col("text"), rule, number)
        found.append(
            when(array_contains(name, number), spans) if number in indexed else spans
        )
    merged = sort_array(
        flatten(array_compact(array(found).cast(f"array<{_SPANS_SCHEMA}>")))
    )
    return joined.withColumn(name, merged).drop(key)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Per row: ``doc_id`` and ``spans`` of ``kind``, ``start`` and ``end``, in code points with the end excluded.

    Spans are ordered by start and then as the rules are; those of different kinds may overlap. Null and empty texts
    have none, and repeated rows each get their row. ``index`` is a stored ``trigram_index`` of the same documents.
    """
    spans = transform(
        "spans",
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return _with_spans(docs.select("doc_id", "text"), "spans", rules, index).select(
        "doc_id", spans.alias("spans")
    )


def _replace(text: Column, spans: Column, mask: str) -> Column:
    """Cut by byte offsets, because finding a code point takes a walk from the start of the text."""

    def stitch(content: Column, reach: Column) -> Column:
        def up_to(span: Column, i: Column) -> Column:
            done = coalesce(get(reach, i - 1), lit(0))
            gap = substring(content, done + 1, span["byte_start"] - done)
            return when(
                span["byte_start"] >= done, concat(gap.cast("string"), lit(mask))
            )

        tail = substr(content, element_at(reach, -1) + 1).cast("string")
        return concat(array_join(transform(spans, up_to), ""), tail)

    reach = prefix_scan(spans["byte_end"], greatest)
    return let(
        text.cast("binary"),
        lambda content: let(reach, lambda ends: stitch(content, ends)),
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Every row of ``docs``, with ``mask`` in place of each secret or run of overlapping secrets. Null stays null."""
    name = unique_name("spans")
    text, spans = col("text"), col(name)
    redacted = when(F.size(spans) > 0, _replace(text, spans, mask)).otherwise(text)
    return _with_spans(docs, name, rules, index).withColumn("text", redacted).drop(name)
