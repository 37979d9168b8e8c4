"""Compile multiple regular expressions into a single minimal byte-level DFA."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from re import _compiler, _constants, _parser
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it can delimit concatenated texts.
SEPARATOR = b"\xff"
LANE_BYTES = 256
MAX_PATTERNS = 64
MAX_STATES = 50_000


class Automaton(NamedTuple):
    """A table-driven DFA: on byte ``b``, state ``s`` transitions to ``table[s, classes[b]]``.

    Bit ``i`` of ``accepts[s]`` is set if ``s`` is an accepting state for pattern ``i``.
    """

    classes: bytes
    table: np.ndarray
    accepts: np.ndarray
    start: int

    def run(self, data: bytes) -> np.ndarray:
        """Return the state after each byte of ``data``.

        The input is split into lanes that are scanned in lockstep, each speculatively from the
        start state. Each lane is then rescanned from the previous lane's final state until it
        converges with the first pass, which rarely takes more than a few bytes.
        """
        padded = data + SEPARATOR * (-len(data) % LANE_BYTES)
        symbols = np.frombuffer(padded.translate(self.classes), np.uint8)
        symbols = np.ascontiguousarray(symbols.reshape(-1, LANE_BYTES).T)
        states = np.empty(symbols.shape, self.table.dtype)
        current = np.full(symbols.shape[1], self.start, self.table.dtype)
        for step, step_symbols in enumerate(symbols):
            states[step] = current = self.table.take(
                current * self.table.shape[1] + step_symbols
            )
        lanes = np.arange(1, symbols.shape[1])
        step = 0
        current = current[:-1]
        while lanes.size:
            current = self.table[current, symbols[step, lanes]]
            is_active = current != states[step, lanes]
            states[step, lanes] = current
            step = (step + 1) % LANE_BYTES
            if step == 0:
                lanes = lanes + 1
                is_active &= lanes < symbols.shape[1]
            lanes = lanes[is_active]
            current = current[is_active]
        return states.T.ravel()[: len(data)]


def compile_anchored(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that scans from the start of a match and accepts at every possible end."""
    return _minimise_dfa(_nfa_to_dfa(_NFA(patterns, backwards=False)))


def compile_reverse_search(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that scans text in reverse and accepts wherever a match starts."""
    nfa = _NFA(patterns, backwards=True)
    nfa.moves[0].append((frozenset(range(256)), 0))
    return _minimise_dfa(_nfa_to_dfa(nfa))


class _NFA:
    """Thompson's construction for ASCII patterns without anchors, lookarounds or backreferences."""

    def __init__(self, patterns: Sequence[str], backwards: bool):
        if len(patterns) > MAX_PATTERNS:
            raise ValueError(f"one automaton takes at most {MAX_PATTERNS} patterns")
        self.backwards = backwards
        self.moves: list[list[tuple[frozenset[int], int]]] = [[]]
        self.skips: list[list[int]] = [[]]
        trees = [_parser.parse(pattern.encode("ascii")) for pattern in patterns]
        self.finals = [
            self._sequence(tree, self._after(0), tree.state.flags) for tree in trees
        ]

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        """Return the epsilon closure of ``states``."""
        visited, stack = set(), list(states)
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack += self.skips[state]
        return frozenset(visited)

    def _after(self, *states: int) -> int:
        self.moves.append([])
        self.skips.append([])
        for state in states:
            self.skips[state].append(len(self.skips) - 1)
        return len(self.skips) - 1

    def _sequence(self, tree: _parser.SubPattern, state: int, flags: int) -> int:
        for opcode, operand in reversed(tree.data) if self.backwards else tree.data:
            match opcode:
                case (
                    _constants.LITERAL
                    | _constants.NOT_LITERAL
                    | _constants.IN
                    | _constants.ANY
                ):
                    atom = _parser.SubPattern(_parser.State(), [(opcode, operand)])
                    matched_bytes = _compiler.compile(atom, flags).findall(
                        bytes(range(SEPARATOR[0]))
                    )
                    prev_state, state = state, self._after()
                    self.moves[prev_state].append(
                        (frozenset(b"".join(matched_bytes)), state)
                    )
                case _constants.SUBPATTERN:
                    _, added_flags, removed_flags, subpattern = operand
                    state = self._sequence(
                        subpattern, state, (flags | added_flags) & ~removed_flags
                    )
                case _constants.BRANCH:
                    state = self._after(
                        *[self._sequence(branch, state, flags) for branch in operand[1]]
                    )
                case _constants.MAX_REPEAT:
                    state = self._repeat(*operand, state, flags)
                case _:
                    raise ValueError(f"{opcode} cannot be compiled into an automaton")
        return state

    def _repeat(
        self,
        min_count: int,
        max_count: int,
        body: _parser.SubPattern,
        state: int,
        flags: int,
    ) -> int:
        for _ in range(min_count):
            state = self._sequence(body, state, flags)
        if max_count == _constants.MAXREPEAT:
            loop_state = self._after(state)
            self.skips[self._sequence(body, loop_state, flags)].append(loop_state)
            return self._after(loop_state)
        for _ in range(max_count - min_count):
            state = self._after(state, self._sequence(body, state, flags))
        return state


def _nfa_to_dfa(nfa: _NFA) -> Automaton:
    """Convert an NFA to a DFA by subset construction over byte equivalence classes."""
    byte_sets = list(
        {byte_set for transitions in nfa.moves for byte_set, _ in transitions}
    )
    membership = [
        [True, *(byte in byte_set for byte_set in byte_sets)] for byte in range(256)
    ]
    _, representatives, classes = np.unique(
        membership, axis=0, return_index=True, return_inverse=True
    )
    subsets = [nfa.closure([0])]
    state_ids, table = {subsets[0]: 0}, []
    for subset in subsets:
        transitions = [
            transition for state in subset for transition in nfa.moves[state]
        ]
        table.append([])
        for byte in representatives.tolist():
            next_subset = nfa.closure(
                target for byte_set, target in transitions if byte in byte_set
            )
            if next_subset not in state_ids:
                state_ids[next_subset] = len(subsets)
                subsets.append(next_subset)
            table[-1].append(state_ids[next_subset])
        if len(subsets) > MAX_STATES:
            raise ValueError(
                "the patterns need too many states; use fewer counted repeats"
            )
    accepts = [
        sum(
            1 << bit
            for bit, final_state in enumerate(nfa.finals)
            if final_state in subset
        )
        for subset in subsets
    ]
    return Automaton(
        bytes(classes.tolist()),
        np.array(table, np.int32),
        np.array(accepts, np.uint64),
        0,
    )


def _minimise_dfa(dfa: Automaton) -> Automaton:
    """Minimise a DFA with Moore's algorithm, refining blocks until their states are equivalent."""
    unique_signatures, blocks = np.unique(dfa.accepts, return_inverse=True)
    n_blocks = 0
    while len(unique_signatures) != n_blocks:
        n_blocks = len(unique_signatures)
        signatures = np.column_stack([blocks, blocks[dfa.table]])
        unique_signatures, representatives, blocks = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
    table = blocks[dfa.table[representatives]].astype(np.int32)
    return Automaton(dfa.classes, table, dfa.accepts[representatives], int(blocks[0]))
