"""Convert regular expressions to trigram index queries (based on Cox 2012).

A query is an OR of alternatives, each an AND of trigrams. It may produce false positives but never false negatives.
Trigrams are lowercase ASCII, so one index supports both case-sensitive and case-insensitive patterns.
Patterns are parsed with the internal parser of Python's `re` module.
"""

import re
from re import _constants as opcodes
from re import _parser

Query = frozenset[frozenset[str]]
# A partial match: the trigrams required so far and a suffix of up to two characters.
_MatchState = tuple[frozenset[str], str]

MAX_ALTERNATIVES = 32
_MAX_CHAR_CLASS_SIZE = 6
_MAX_UNROLLED = 3
_REPEAT_OPCODES = (opcodes.MAX_REPEAT, opcodes.MIN_REPEAT, opcodes.POSSESSIVE_REPEAT)
_ZERO_WIDTH_OPCODES = (opcodes.AT, opcodes.ASSERT, opcodes.ASSERT_NOT)
# Spark and Python interpret nested character classes, class intersections and \v differently.
_JAVA_SPECIFIC_SYNTAX = re.compile(r"\[(?:\\.|[^\\\]])*(?:\[|&&)|\\v")


def build_trigram_query(pattern: str) -> Query | None:
    """Return the trigram query for a pattern, or None if a match requires no trigram or the syntax is Java-specific."""
    if _JAVA_SPECIFIC_SYNTAX.search(pattern):
        return None
    try:
        parsed = _parser.parse(pattern)
    except re.error:
        return None
    alternatives = {
        trigrams for trigrams, _ in _advance_states(parsed, {(frozenset(), "")})
    }
    minimal = frozenset(
        trigrams
        for trigrams in alternatives
        if not any(other < trigrams for other in alternatives)
    )
    return minimal if all(minimal) else None


def _advance_states(
    subpattern: _parser.SubPattern, states: set[_MatchState]
) -> set[_MatchState]:
    for opcode, argument in subpattern:
        if opcode is opcodes.BRANCH:
            states = {
                state
                for branch in argument[1]
                for state in _advance_states(branch, states)
            }
        elif opcode is opcodes.SUBPATTERN:
            states = _advance_states(argument[-1], states)
        elif opcode in _REPEAT_OPCODES:
            states = _expand_repeat(*argument, states)
        elif characters := _expand_char_class(opcode, argument):
            states = {
                _extend_state(state, character)
                for state in states
                for character in characters
            }
        elif opcode not in _ZERO_WIDTH_OPCODES:
            states = _reset_suffixes(states)
        if len(states) > MAX_ALTERNATIVES:
            states = {
                (frozenset.intersection(*(trigrams for trigrams, _ in states)), "")
            }
    return states


def _expand_repeat(
    min_reps: int, max_reps: int, body: _parser.SubPattern, states: set[_MatchState]
) -> set[_MatchState]:
    n_unrolled = min(min_reps, _MAX_UNROLLED)
    for _ in range(n_unrolled):
        states = _advance_states(body, states)
    if max_reps == n_unrolled:
        return states
    return (
        states | _advance_states(body, states)
        if max_reps == n_unrolled + 1
        else _reset_suffixes(states)
    )


def _expand_char_class(opcode: int, argument) -> set[str]:
    """Return the lowercased characters of an ASCII literal or small character class, or an empty set otherwise."""
    members = argument if opcode is opcodes.IN else [(opcode, argument)]
    if len(members) > _MAX_CHAR_CLASS_SIZE or not all(
        kind is opcodes.LITERAL and code < 128 for kind, code in members
    ):
        return set()
    return {chr(code).lower() for _, code in members}


def _extend_state(state: _MatchState, character: str) -> _MatchState:
    trigrams, suffix = state[0], state[1] + character
    return trigrams | {suffix} if len(suffix) == 3 else trigrams, suffix[-2:]


def _reset_suffixes(states: set[_MatchState]) -> set[_MatchState]:
    return {(trigrams, "") for trigrams, _ in states}
