"""One deterministic automaton for many regular expressions.

Supported syntax: literals, ``\\`` escapes of single characters, classes like
``[a-z_-]``, groups ``(...)`` and ``(?i:...)`` (either case), ``|``, ``?``, ``*``,
``+`` and ``{n,}``, over characters below 256.  The expressions become one
nondeterministic automaton, which subset construction makes deterministic and
partition refinement makes minimal.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


class _Builder:
    """Nondeterministic automaton: per state its free moves and its moves on a set of characters."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.moves: list[list[tuple[frozenset[int], int]]] = []

    def state(self) -> int:
        self.free.append([])
        self.moves.append([])
        return len(self.free) - 1

    def add(self, pattern: str, start: int) -> int:
        """Add ``pattern`` behind ``start``; returns the state reached at its end."""
        self.text, self.at = pattern, 0
        end = self._choice(start, False)
        if self.at < len(pattern):
            raise ValueError(f"unexpected {pattern[self.at]!r} at {self.at} in {pattern!r}")
        return end

    def _next(self, expected: str) -> bool:
        if self.text.startswith(expected, self.at):
            self.at += len(expected)
            return True
        return False

    def _choice(self, start: int, any_case: bool) -> int:
        end = self.state()
        while True:
            here = self.state()
            self.free[start].append(here)
            while self.at < len(self.text) and self.text[self.at] not in "|)":
                here = self._repeated(here, any_case)
            self.free[here].append(end)
            if not self._next("|"):
                return end

    def _repeated(self, start: int, any_case: bool) -> int:
        begin = self.at
        end = self._single(start, any_case)
        after = self.at
        least, more = 1, False
        if self._next("?"):
            least = 0
        elif self._next("*"):
            least, more = 0, True
        elif self._next("+"):
            more = True
        elif self._next("{"):
            close = self.text.index(",}", self.at)
            least, more, self.at = int(self.text[self.at:close]), True, close + 2
        else:
            return end
        resume = self.at
        if least == 0:
            self.free[start].append(end)
        last = start
        for _ in range(least - 1):       # each further required repeat is a copy
            last = end
            self.at = begin
            end = self._single(last, any_case)
        if more:
            self.free[end].append(last)
        self.at = resume
        if self.at < after:
            raise ValueError("malformed repeat")
        joined = self.state()            # keeps later moves out of the loop
        self.free[end].append(joined)
        return joined

    def _single(self, start: int, any_case: bool) -> int:
        inner = self.state()             # keeps loops from re-entering what comes before
        self.free[start].append(inner)
        if self._next("("):
            end = self._choice(inner, self._next("?i:") or any_case)
            if not self._next(")"):
                raise ValueError(f"missing ) in {self.text!r}")
            return end
        chars = self._class() if self._next("[") else {self._char()}
        if any_case:
            chars |= {c ^ 32 for c in chars if chr(c).isascii() and chr(c).isalpha()}
        end = self.state()
        self.moves[inner].append((frozenset(chars), end))
        return end

    def _char(self) -> int:
        self._next("\\")
        self.at += 1
        return ord(self.text[self.at - 1])

    def _class(self) -> set[int]:
        chars: set[int] = set()
        while not self._next("]"):
            first = self._char()
            if self.text[self.at] == "-" and self.text[self.at + 1] != "]":
                self.at += 1
                chars |= set(range(first, self._char() + 1))
            else:
                chars.add(first)
        return chars

    def closure(self, state: int) -> int:
        """Bit set of ``state`` and all that free moves reach from it."""
        found, todo = 1 << state, [state]
        while todo:
            for other in self.free[todo.pop()]:
                if not found >> other & 1:
                    found |= 1 << other
                    todo.append(other)
        return found


@dataclass
class Automaton:
    """Minimal automaton that stops as soon as any expression has matched anywhere.

    ``classes`` maps each byte to its character class; class 0 holds the characters that
    no match can contain.  ``table[state + class]`` is the next state.  States are
    multiples of the number of classes, the start is 0 and ``match`` the last one.
    """

    classes: bytes
    table: list[int]
    match: int


def compile_patterns(patterns: Iterable[str]) -> Automaton:
    """The automaton that finds the first place where one of ``patterns`` has matched."""
    nfa = _Builder()
    start = nfa.state()
    ends = sum(1 << e for e in {nfa.add(p, start) for p in patterns})
    used = {chars for moves in nfa.moves for chars, _ in moves}
    kinds: dict[frozenset, int] = {frozenset(): 0}
    classes = bytes(kinds.setdefault(frozenset(s for s in used if b in s), len(kinds)) for b in range(256))
    # For each state that reads characters: where each class leads, free moves included.
    steps = {}
    for state, moves in enumerate(nfa.moves):
        for chars, target in moves:
            for kind in {classes[c] for c in chars}:
                steps.setdefault(1 << state, []).append((kind, nfa.closure(target)))
    reading = sum(steps) | ends

    # Subset construction on bit sets.  The start is part of every state, so matches may begin anywhere.
    first = nfa.closure(start) & reading
    numbers, subsets, moves = {first: 0}, [first], []
    for number, subset in enumerate(subsets):
        if subset & ends:
            moves.append([number] * len(kinds))
            continue
        row, left = [first] * len(kinds), subset
        while left:
            state = left & -left
            left ^= state
            for kind, reached in steps[state]:
                row[kind] |= reached & reading
        for target in row:
            if target not in numbers:
                numbers[target] = len(subsets)
                subsets.append(target)
        moves.append([numbers[t] for t in row])

    # Minimisation: split groups of states until equal groups move to equal groups.
    targets = np.array(moves)
    group = np.array([bool(s & ends) for s in subsets], np.int64)
    targets[group == 1] = int(group.argmax())        # all matches are one state
    size = 0
    while size != (size := group.max() + 1):
        rows = np.column_stack((group, group[targets])).astype(np.int32)
        group = np.unique(rows.view(f"V{rows.shape[1] * 4}"), return_inverse=True)[1].reshape(-1)
    _, example = np.unique(group, return_index=True)
    match = group[[bool(s & ends) for s in subsets].index(True)]
    order = sorted(range(size), key=lambda g: (g == match, g != group[0]))
    place = np.empty(size, np.int64)
    place[order] = np.arange(size) * len(kinds)
    return Automaton(classes, place[group[targets[example[order]]]].reshape(-1).tolist(), int(place[match]))
