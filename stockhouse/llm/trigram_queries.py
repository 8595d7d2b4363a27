"""Derive the trigrams a text must contain to match a regular expression (based on Cox, 2012).

Trigrams are three UTF-8 bytes with ASCII letters lowercased, so one index supports patterns in any case.
"""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser

import numpy as np

# Limits on enumerating exact strings. Beyond them a query becomes less selective but never misses a match.
_MAX_STRINGS = 32
_MAX_CLASS_SIZE = 8


@dataclass(frozen=True)
class Query:
    """A boolean AND or OR over ``parts``, each of which is a trigram or a nested query."""

    needs_all: bool
    parts: frozenset["Query | int"]

    def trigrams(self) -> set[int]:
        return set().union(
            *(
                part.trigrams() if isinstance(part, Query) else {part}
                for part in self.parts
            )
        )

    def evaluate(self, get_postings: Callable[[int], np.ndarray]) -> np.ndarray:
        """Intersect or union the trigrams' posting lists. ``MATCH_ALL`` has none and cannot be evaluated."""
        posting_lists = [
            (
                part.evaluate(get_postings)
                if isinstance(part, Query)
                else get_postings(part)
            )
            for part in self.parts
        ]
        return reduce(
            np.intersect1d if self.needs_all else np.union1d,
            sorted(posting_lists, key=len),
        )


MATCH_ALL = Query(True, frozenset())

# Analysis result for a subpattern: the exact set of strings it matches, or a query as a fallback.
_MatchInfo = set[bytes] | Query


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text containing a match for the pattern, compiled with ``re.ASCII``."""
    return _to_query(_analyse_sequence(_parser.parse(pattern, re.ASCII)))


def _analyse_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    """Extend the exact string set node by node; when that fails, flush it to an AND clause and start a new set."""
    clauses, strings = [], {b""}
    for opcode, argument in nodes:
        match_info = _analyse_node(opcode.name, argument)
        if isinstance(match_info, Query):
            clauses, strings = [*clauses, _to_query(strings), match_info], {b""}
        elif len(strings) * len(match_info) > _MAX_STRINGS:
            clauses, strings = [*clauses, _to_query(strings)], match_info
        else:
            strings = {prefix + suffix for prefix in strings for suffix in match_info}
    return _all_of([*clauses, _to_query(strings)]) if clauses else strings


def _analyse_node(opcode: str, argument) -> _MatchInfo:
    match opcode, argument:
        case "LITERAL", code:
            return {chr(code).encode(errors="surrogatepass").lower()}
        case "RANGE", (low, high) if high - low < _MAX_CLASS_SIZE:
            return _merge_alternatives(
                [_analyse_node("LITERAL", code) for code in range(low, high + 1)]
            )
        case "IN", members:
            return _merge_alternatives(
                [_analyse_node(kind.name, member) for kind, member in members]
            )
        case "BRANCH", (_, branches):
            return _merge_alternatives(
                [_analyse_sequence(branch) for branch in branches]
            )
        case "SUBPATTERN", (_, added_flags, _, body) if not added_flags & re.UNICODE:
            return _analyse_sequence(body)
        case (
            ("MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT"),
            (min_count, max_count, body),
        ):
            if max_count <= 3:
                return _merge_alternatives(
                    [
                        _analyse_sequence(list(body) * n)
                        for n in range(min_count, max_count + 1)
                    ]
                )
            return _to_query(_analyse_sequence(list(body) * min(min_count, 3)))
        case (("AT" | "ASSERT" | "ASSERT_NOT"), _):
            return {b""}
    return MATCH_ALL


def _merge_alternatives(alternatives: list[_MatchInfo]) -> _MatchInfo:
    if (
        all(isinstance(alternative, set) for alternative in alternatives)
        and sum(map(len, alternatives)) <= _MAX_STRINGS
    ):
        return set().union(*alternatives)
    return _any_of(map(_to_query, alternatives))


def _to_query(known: _MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        _all_of(int.from_bytes(text[i : i + 3]) for i in range(len(text) - 2))
        for text in known
    )


def _all_of(parts: Iterable[Query | int]) -> Query:
    return Query(True, frozenset(parts) - {MATCH_ALL})


def _any_of(parts: Iterable[Query]) -> Query:
    parts = frozenset(parts)
    return MATCH_ALL if MATCH_ALL in parts else Query(False, parts)
