"""Word-level automata for matching templates with optional and replaceable regions.

Templates use the SPDX license template markup:

* ``<<beginOptional>> ... <<endOptional>>`` may be omitted as a whole. Regions can be nested.
* ``<<var;name="n";match="one|or another">>`` matches one of the literal alternatives.
* ``<<var;name="n";match=".+">>``, or any other pattern, matches up to ``MAX_REPLACED_WORDS`` words.

All other words are mandatory and must match exactly, ignoring punctuation and ASCII case.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Sequence

MAX_REPLACED_WORDS = 20

_TAG_PATTERN = re.compile(r"<<(.*?)>>(?!>)", re.DOTALL)
_LITERAL_ALTERNATIVES_PATTERN = re.compile(r'match="([\w |,-]+)"')
_WORD_BYTES = (string.digits + string.ascii_letters).encode() + bytes(range(128, 256))
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else 32 for byte in range(256)
).lower()
_WILDCARD_WORD = b""


def split_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into runs of digits, letters and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


class WordAutomaton:
    """A template compiled to a nondeterministic finite automaton (NFA) with forward-only edges."""

    def __init__(self, markup: str):
        self.mandatory: set[bytes] = set()
        self._edges: list[list[tuple[bytes, int]]] = []
        self._skips: list[list[int]] = []
        self._final = self._compile(markup, self._new_state())
        if not self.mandatory:
            raise ValueError("a template needs at least one mandatory word")
        self._moves, self._accepts = self._without_skips()

    def find(self, words: Sequence[bytes]) -> list[tuple[int, int]]:
        """Return the start and length of each match. Optional words are matched greedily."""
        end_by_start: dict[int, int] = {}
        # Maps each active state to the earliest start of the partial matches that reached it.
        active_states: dict[int, int] = {}
        initial_transitions = self._moves[0]
        for position, word in enumerate(words):
            if (
                active_states
                or word in initial_transitions
                or _WILDCARD_WORD in initial_transitions
            ):
                active_states = self._advance({**active_states, 0: position}, word)
                starts = [
                    start
                    for state, start in active_states.items()
                    if self._accepts[state]
                ]
                if starts:
                    end_by_start[min(starts)] = position + 1
        return [(start, end - start) for start, end in sorted(end_by_start.items())]

    def _advance(self, active_states: dict[int, int], word: bytes) -> dict[int, int]:
        next_states: dict[int, int] = {}
        for state, start in active_states.items():
            transitions = self._moves[state]
            for target in (
                *transitions.get(word, ()),
                *transitions.get(_WILDCARD_WORD, ()),
            ):
                next_states[target] = min(start, next_states.get(target, start))
        return next_states

    def _compile(self, markup: str, state: int) -> int:
        optional_starts: list[int] = []
        for index, part in enumerate(_TAG_PATTERN.split(markup)):
            tag = part.split(";")[0]
            if index % 2 == 0:
                words = split_words(part.encode())
                self.mandatory.update([] if optional_starts else words)
                state = self._chain(state, words)[-1]
            elif tag == "beginOptional":
                optional_starts.append(state)
            elif tag == "endOptional" and optional_starts:
                state = self._merge([optional_starts.pop(), state])
            elif tag == "var":
                state = self._replaceable(state, part)
            else:
                raise ValueError(f"unexpected <<{part}>> in a template")
        if optional_starts:
            raise ValueError("an optional region of a template is never closed")
        return state

    def _replaceable(self, state: int, tag: str) -> int:
        if literal_match := _LITERAL_ALTERNATIVES_PATTERN.search(tag):
            alternatives = [
                split_words(choice.encode()) for choice in literal_match[1].split("|")
            ]
            return self._merge(
                [self._chain(state, words)[-1] for words in alternatives]
            )
        return self._merge(self._chain(state, [_WILDCARD_WORD] * MAX_REPLACED_WORDS))

    def _new_state(self) -> int:
        self._edges.append([])
        self._skips.append([])
        return len(self._edges) - 1

    def _chain(self, state: int, words: list[bytes]) -> list[int]:
        """Add a path from ``state`` that consumes ``words``, and return its states in order."""
        states = [state]
        for word in words:
            states.append(self._new_state())
            self._edges[states[-2]].append((word, states[-1]))
        return states

    def _merge(self, states: list[int]) -> int:
        """Add a state reachable from each of ``states`` by an epsilon transition."""
        merged_state = self._new_state()
        for state in states:
            self._skips[state].append(merged_state)
        return merged_state

    def _without_skips(self) -> tuple[list[dict[bytes, set[int]]], list[bool]]:
        """Return each state's transitions and accepting flag, merged over its epsilon closure."""
        transitions = [defaultdict(set) for _ in self._edges]
        is_accepting = [state == self._final for state in range(len(transitions))]
        for state in reversed(range(len(transitions))):
            for word, target in self._edges[state]:
                transitions[state][word].add(target)
            for epsilon_target in self._skips[state]:
                is_accepting[state] |= is_accepting[epsilon_target]
                for word, targets in transitions[epsilon_target].items():
                    transitions[state][word] |= targets
        return transitions, is_accepting
