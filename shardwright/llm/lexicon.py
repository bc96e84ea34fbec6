"""Fuzzy matching of words against a lexicon, with one DFA transition per character.

Each term has a Levenshtein automaton that accepts the words within a small edit distance of it.
Intersecting these with the lexicon's trie gives a single NFA whose states pair a trie node with an
edit count. Each DFA state is a set of NFA states, built lazily when a word first reaches it, so the
cost of matching a word does not depend on the size of the lexicon.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

# A term ending in this marker is an exact prefix match on the rest of the term.
STEM_MARKER = "~"
# Digits and symbols that can replace letters without counting as an edit.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}


class Match(NamedTuple):
    term: str
    edits: int


def get_max_edit_distance(term: str) -> int:
    """Return the edit distance allowed for ``term``.

    Stems must match exactly, as must short terms, which would otherwise give too many false positives.
    """
    return (
        0 if term.endswith(STEM_MARKER) or len(term) < 5 else 1 if len(term) < 10 else 2
    )


@dataclass(eq=False)
class _TrieNode:
    children: dict[str, _TrieNode] = field(default_factory=dict)
    word: str | None = None
    stem: str | None = None
    most_edits: int = 0


class _NfaState(NamedTuple):
    """A trie node and edit count. ``owed`` is the character required to complete a transposition."""

    node: _TrieNode
    edits: int
    owed: str = ""


@dataclass(eq=False)
class _DfaState:
    positions: frozenset[_NfaState]
    stems: frozenset[str]
    matches: tuple[Match, ...]
    successors: dict[str, _DfaState | None] = field(default_factory=dict)


class FuzzyLexicon:
    """A matcher allowing insertions, deletions, substitutions and transpositions anywhere in a word."""

    def __init__(self, terms: Iterable[str]):
        self._root, self._states = _TrieNode(), {}
        for term in terms:
            node = self._root
            node.most_edits = max(node.most_edits, get_max_edit_distance(term))
            for char in term.removesuffix(STEM_MARKER):
                node = node.children.setdefault(char, _TrieNode())
                node.most_edits = max(node.most_edits, get_max_edit_distance(term))
            if term.endswith(STEM_MARKER):
                node.stem = term
            else:
                node.word = term
        self._start = self._state_at([_NfaState(self._root, 0)], frozenset())

    def matches(self, word: str) -> tuple[Match, ...]:
        """Return every term that matches ``word``, with its minimum edit distance."""
        state = self._start
        for char in word:
            if char not in state.successors:
                state.successors[char] = self._successor(state, char)
            if (state := state.successors[char]) is None:
                return ()
        return state.matches

    def _successor(self, state: _DfaState, char: str) -> _DfaState | None:
        next_states = [
            next_state
            for nfa_state in state.positions
            for next_state in self._moves(nfa_state, char)
        ]
        return self._state_at(next_states, state.stems)

    def _state_at(
        self, pending: list[_NfaState], stems: frozenset[str]
    ) -> _DfaState | None:
        """Get or create the DFA state for the epsilon closure (deletions) of the ``pending`` states."""
        min_edits: dict[tuple[_TrieNode, str], int] = {}
        while pending:
            node, edits, required_char = pending.pop()
            if edits < min_edits.get((node, required_char), node.most_edits + 1):
                min_edits[node, required_char] = edits
                deletion_targets = () if required_char else node.children.values()
                pending += [_NfaState(child, edits + 1) for child in deletion_targets]

        nfa_states = frozenset(
            _NfaState(node, n, required_char)
            for (node, required_char), n in min_edits.items()
        )
        stems |= {node.stem for node, n, _ in nfa_states if node.stem and not n}
        if (nfa_states or stems) and (nfa_states, stems) not in self._states:
            matches = [Match(stem, 0) for stem in stems] + [
                Match(node.word, edits)
                for node, edits, required_char in nfa_states
                if node.word
                and not required_char
                and edits <= get_max_edit_distance(node.word)
            ]
            self._states[nfa_states, stems] = _DfaState(
                nfa_states, stems, tuple(sorted(matches))
            )
        return self._states.get((nfa_states, stems))

    def _moves(self, nfa_state: _NfaState, char: str) -> Iterator[_NfaState]:
        node, edits, required_char = nfa_state
        equivalent_chars = char + LEET_SUBSTITUTIONS.get(char, "")
        if required_char:
            yield from [_NfaState(node, edits)] * (required_char in equivalent_chars)
            return
        for expected, child in node.children.items():
            if expected in equivalent_chars:
                yield _NfaState(child, edits)
            else:
                yield _NfaState(child, edits + 1)
                if char in child.children:
                    yield _NfaState(child.children[char], edits + 1, expected)
        yield _NfaState(node, edits + 1)
