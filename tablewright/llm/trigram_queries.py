"""Convert a regular expression to a Boolean trigram query that every match satisfies (based on Cox, 2012).

Queries apply to lowercased text and contain only printable ASCII. Unsupported syntax is treated as matching any text,
so a query may produce false positives but never false negatives.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax
from typing import Any, NamedTuple

# A subpattern's exact matches are enumerated only while there are at most this many.
MAX_STRING_VARIANTS = 16
_PRINTABLE = range(0x20, 0x7F)


@dataclass(frozen=True)
class AllOf:
    """Logical AND of ``parts``, each of which is a trigram or a nested query."""

    parts: tuple[Query, ...]


@dataclass(frozen=True)
class AnyOf:
    """Logical OR of ``parts``."""

    parts: tuple[Query, ...]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(())


class _MatchInfo(NamedTuple):
    """The exact set of strings a subpattern matches if that set is small, or else a query that all matches satisfy."""

    spellings: frozenset[str] | None = None
    required: Query = MATCH_ALL

    @property
    def query(self) -> Query:
        if self.spellings is None:
            return self.required
        return _any_of(
            _all_of(text[i : i + 3] for i in range(len(text) - 2))
            for text in sorted(self.spellings)
        )


def trigram_query(pattern: str) -> Query:
    """Build the trigram query for a Java regular expression, or return ``MATCH_ALL`` if it requires no trigram."""
    try:
        with warnings.catch_warnings(action="ignore", category=FutureWarning):
            return _analyze_sequence(syntax.parse(pattern)).query
    except re.error:
        return MATCH_ALL


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by ``query``."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def _all_of(parts: Iterable[Query]) -> Query:
    operands = tuple(
        dict.fromkeys(
            operand
            for part in parts
            for operand in (part.parts if isinstance(part, AllOf) else [part])
        )
    )
    return operands[0] if len(operands) == 1 else AllOf(operands)


def _any_of(parts: Iterable[Query]) -> Query:
    operands = tuple(dict.fromkeys(parts))
    if MATCH_ALL in operands:
        return MATCH_ALL
    return operands[0] if len(operands) == 1 else AnyOf(operands)


def _analyze_sequence(nodes: Iterable[tuple[Any, Any]]) -> _MatchInfo:
    variants, clauses = frozenset([""]), []
    for node in nodes:
        node_info = _analyze_node(*node)
        if (
            node_info.spellings is not None
            and len(variants) * len(node_info.spellings) <= MAX_STRING_VARIANTS
        ):
            variants = frozenset(
                prefix + suffix for prefix in variants for suffix in node_info.spellings
            )
        else:
            clauses += [_MatchInfo(variants).query, node_info.required]
            variants = node_info.spellings or frozenset([""])
    return (
        _MatchInfo(required=_all_of([*clauses, _MatchInfo(variants).query]))
        if clauses
        else _MatchInfo(variants)
    )


def _analyze_node(operator: Any, argument: Any) -> _MatchInfo:
    match operator:
        case syntax.LITERAL:
            return _analyze_characters([argument])
        case syntax.IN:
            return _analyze_character_class(argument)
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in argument[1]]
            )
        case syntax.SUBPATTERN:
            return _analyze_sequence(argument[-1])
        case syntax.ATOMIC_GROUP:
            return _analyze_sequence(argument)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            return _analyze_repetition(*argument)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return _analyze_sequence([])
    return _MatchInfo()


def _analyze_characters(code_points: Iterable[int]) -> _MatchInfo:
    variants = frozenset(
        chr(code_point).lower() if code_point in _PRINTABLE else ""
        for code_point in code_points
    )
    return (
        _MatchInfo()
        if "" in variants or len(variants) > MAX_STRING_VARIANTS
        else _MatchInfo(variants)
    )


def _analyze_character_class(members: list[tuple[Any, Any]]) -> _MatchInfo:
    if (syntax.LITERAL, ord("[")) in members:
        raise re.error("Java may read this bracket as a nested class")
    if any(operator not in (syntax.LITERAL, syntax.RANGE) for operator, _ in members):
        return _MatchInfo()
    bounds = [
        value if operator is syntax.RANGE else (value, value)
        for operator, value in members
    ]
    return _analyze_characters(
        code_point for low, high in bounds for code_point in range(low, high + 1)
    )


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if all(branch.spellings is not None for branch in branches):
        variants = frozenset().union(*(branch.spellings for branch in branches))
        if len(variants) <= MAX_STRING_VARIANTS:
            return _MatchInfo(variants)
    return _MatchInfo(required=_any_of(branch.query for branch in branches))


def _analyze_repetition(
    min_count: int, max_count: int, body: Iterable[tuple[Any, Any]]
) -> _MatchInfo:
    if max_count <= 3:
        return _analyze_alternation(
            [_analyze_sequence(list(body) * n) for n in range(min_count, max_count + 1)]
        )
    return _MatchInfo(required=_analyze_sequence(list(body) * min(min_count, 3)).query)
