"""Derive the trigrams a text must contain to match a regular expression (based on Cox, 2012).

A pattern is parsed into a sequence of nodes. Consecutive nodes that match only a few strings are
expanded into their Cartesian product, and each such run requires all trigrams of at least one of
its strings. Other nodes add no constraint, so a query may have false positives but never false
negatives. Trigrams are lowercase ASCII.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as codes
from re import _parser as python_regex

# Maximum number of strings that a run of nodes is expanded into.
MAX_STRINGS = 8

REPEAT_OPCODES = (codes.MAX_REPEAT, codes.MIN_REPEAT, codes.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class AllOf:
    parts: tuple["Query", ...]


@dataclass(frozen=True)
class AnyOf:
    parts: tuple["Query", ...]


Query = str | AllOf | AnyOf

MATCH_ALL = AllOf(())


def build_trigram_query(pattern: str) -> Query:
    """Build the Boolean trigram query for a regex in the syntax common to Java and Python."""
    parsed = python_regex.parse(pattern)
    if parsed.getwidth()[0] == 0:
        raise ValueError(f"{pattern!r} can match the empty string")
    return _query_for_sequence(parsed)


def trigrams_of(query: Query) -> set[str]:
    if isinstance(query, str):
        return {query}
    return set().union(*map(trigrams_of, query.parts))


def _all_of(parts: Iterable[Query]) -> Query:
    clauses = tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    return clauses[0] if len(clauses) == 1 else AllOf(clauses)


def _any_of(parts: Iterable[Query]) -> Query:
    clauses = tuple(dict.fromkeys(parts))
    if MATCH_ALL in clauses:
        return MATCH_ALL
    return clauses[0] if len(clauses) == 1 else AnyOf(clauses)


def _query_for_strings(strings: set[str]) -> Query:
    return _any_of(
        _all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in sorted(strings)
    )


def _query_for_sequence(parts) -> Query:
    clauses, run_strings = [], {""}
    for opcode, operand in parts:
        strings = _expand_node(opcode, operand)
        if extended := _product(run_strings, strings):
            run_strings = extended
            continue
        clauses.append(_query_for_strings(run_strings))
        run_strings = strings or {""}
        if not strings:
            clauses.append(_query_for_node(opcode, operand))
    return _all_of([*clauses, _query_for_strings(run_strings)])


def _query_for_node(opcode, operand) -> Query:
    if opcode is codes.BRANCH:
        return _any_of(map(_query_for_sequence, operand[1]))
    if opcode is codes.SUBPATTERN or (opcode in REPEAT_OPCODES and operand[0] > 0):
        return _query_for_sequence(operand[-1])
    return MATCH_ALL


def _expand_node(opcode, operand) -> set[str] | None:
    """Return all strings a node can match, lowercased, or None if too many or not ASCII."""
    if opcode is codes.LITERAL:
        return {chr(operand).lower()} if operand < 128 else None
    if opcode is codes.RANGE:
        return _union(
            _expand_node(codes.LITERAL, c) for c in range(operand[0], operand[1] + 1)
        )
    if opcode is codes.IN:
        return _union(_expand_node(*member) for member in operand)
    if opcode is codes.BRANCH:
        return _union(map(_expand_sequence, operand[1]))
    if opcode is codes.SUBPATTERN:
        return _expand_sequence(operand[-1])
    if opcode in REPEAT_OPCODES and operand[1] <= MAX_STRINGS:
        min_repeats, max_repeats, body = operand
        return _union(
            _expand_sequence(list(body) * n)
            for n in range(min_repeats, max_repeats + 1)
        )
    return {""} if opcode in (codes.AT, codes.ASSERT, codes.ASSERT_NOT) else None


def _expand_sequence(parts) -> set[str] | None:
    strings = {""}
    for node in parts:
        strings = _product(strings, _expand_node(*node))
    return strings


def _product(prefixes: set[str] | None, suffixes: set[str] | None) -> set[str] | None:
    if not prefixes or not suffixes or len(prefixes) * len(suffixes) > MAX_STRINGS:
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _union(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    strings = set()
    for alternative in alternatives:
        if alternative is None or len(strings := strings | alternative) > MAX_STRINGS:
            return None
    return strings
