"""Probabilistic automata for token formats, inferred by state merging (ALERGIA).

Examples are encoded as character classes and inserted into a prefix tree. In breadth-first order,
each state is merged into the first retained ("red") state whose suffix distribution is
statistically compatible with its own. Character emission probabilities are then estimated for each
remaining state, which captures fixed prefixes as well as alphabets and lengths.
"""

import math
from collections import Counter, deque
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

# Bytes outside these character classes fall into one extra catch-all class.
_CHAR_CLASSES = (
    digits,
    "abcdef",
    ascii_lowercase[6:],
    ascii_uppercase,
    "+/=",
    "_-",
    ".",
)
_BYTE_TO_CLASS = bytes(
    next(
        (n for n, members in enumerate(_CHAR_CLASSES) if chr(byte) in members),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)
_END_SYMBOL = len(_CHAR_CLASSES) + 1
# Log probability of a character or the end symbol under the uniform background model.
_UNIFORM_LOG_PROB = -math.log(sum(map(len, _CHAR_CLASSES)) + 1)
# Smoothing pseudocounts that give unseen classes and characters a nonzero probability.
_CLASS_PRIOR = 0.01
_CHARACTER_PRIOR = 0.5
# State entered when there is no matching transition.
_DEAD_STATE = -1
# Below this many tokens, a scalar loop is faster than vectorized scoring.
_FEW_TOKENS = 32


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    children: dict[int, "_State"] = field(default_factory=dict)


@dataclass(frozen=True)
class Automaton:
    """Probabilistic automaton stored as tables indexed by state.

    ``moves`` holds the transitions by character class. ``emissions`` and ``endings`` hold the log
    probabilities of each byte and of the end symbol.
    """

    moves: list[dict[int, int]]
    emissions: list[list[float]]
    endings: list[float]

    @classmethod
    def infer(
        cls, examples: Sequence[bytes], significance: float = 0.001
    ) -> "Automaton":
        """Infer a token format. States that differ at the ``significance`` level are not merged."""
        root = _State()
        for example in examples:
            state = root
            for symbol in example.translate(_BYTE_TO_CLASS):
                state.counts[symbol] += 1
                if symbol not in state.children:
                    state.children[symbol] = _State()
                state = state.children[symbol]
            state.counts[_END_SYMBOL] += 1
        states = _merge_states(root, math.sqrt(math.log(2 / significance) / 2))

        state_ids = {state: state_id for state_id, state in enumerate(states)}
        transitions = [
            {symbol: state_ids[child] for symbol, child in s.children.items()}
            for s in states
        ]
        emission_counts = [Counter() for _ in states]
        for example in examples:
            state_id = 0
            for byte in example:
                emission_counts[state_id][byte] += 1
                state_id = transitions[state_id][_BYTE_TO_CLASS[byte]]
        emissions = [
            _emission_log_probs(s.counts, byte_counts)
            for s, byte_counts in zip(states, emission_counts, strict=True)
        ]
        return cls(
            transitions,
            emissions,
            [math.log(_smoothed_probability(s.counts, _END_SYMBOL)) for s in states],
        )

    def log_likelihood(self, token: bytes) -> float:
        """Return a token's natural-log probability, using the uniform model in the dead state."""
        return self._walk(token, 0, 0.0)

    def log_likelihoods(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute :meth:`log_likelihood` for a ragged array of tokens, vectorized across tokens."""
        transitions, emissions, endings = self._tables
        totals = np.zeros(len(offsets) - 1)
        rows = np.arange(len(offsets) - 1)
        positions = offsets[:-1]
        states = np.zeros_like(rows)
        while len(rows) >= _FEW_TOKENS:
            remaining = offsets[rows + 1] - positions
            is_dead = states == _DEAD_STATE
            done = is_dead | (remaining == 0)
            final_log_probs = np.where(
                is_dead, uniform_log_likelihood(remaining), endings[states]
            )
            totals[rows[done]] += final_log_probs[done]
            rows = rows[~done]
            positions = positions[~done]
            states = states[~done]
            totals[rows] += emissions[states, data[positions]]
            positions, states = positions + 1, transitions[states, data[positions]]
        for row, position, state in zip(rows, positions, states.tolist(), strict=True):
            suffix = data[position : offsets[row + 1]].tobytes()
            totals[row] = self._walk(suffix, state, totals[row].item())
        return totals

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        by_class = np.array(
            [
                [transitions.get(symbol, _DEAD_STATE) for symbol in range(_END_SYMBOL)]
                for transitions in self.moves
            ]
        )
        return (
            by_class[:, list(_BYTE_TO_CLASS)],
            np.array(self.emissions),
            np.array(self.endings),
        )

    def _walk(self, suffix: bytes, state: int, total: float) -> float:
        for position, byte in enumerate(suffix):
            if state == _DEAD_STATE:
                return total + uniform_log_likelihood(len(suffix) - position)
            total += self.emissions[state][byte]
            state = self.moves[state].get(_BYTE_TO_CLASS[byte], _DEAD_STATE)
        return total + (
            _UNIFORM_LOG_PROB if state == _DEAD_STATE else self.endings[state]
        )


def uniform_log_likelihood(length: int) -> float:
    """Return a token's log probability if all characters and the end symbol are equally likely."""
    return (length + 1) * _UNIFORM_LOG_PROB


def _merge_states(root: _State, tolerance: float) -> list[_State]:
    red_states = [root]
    red_set = {root}
    frontier = deque((root, symbol) for symbol in sorted(root.children))
    while frontier:
        parent, symbol = frontier.popleft()
        state = parent.children[symbol]
        target = next(
            (
                red
                for red in red_states
                if _are_states_compatible(red, state, tolerance)
            ),
            None,
        )
        if target is None:
            red_states.append(state)
            red_set.add(state)
            frontier.extend(
                (state, next_symbol) for next_symbol in sorted(state.children)
            )
        else:
            parent.children[symbol] = target
            frontier.extend(edge for edge in _fold(target, state) if edge[0] in red_set)
    return red_states


def _are_states_compatible(target: _State, source: _State, tolerance: float) -> bool:
    """Check that frequencies in two states and their descendants agree within Hoeffding's bound."""
    pairs = [(target, source)]
    while pairs:
        target, source = pairs.pop()
        m, n = target.counts.total(), source.counts.total()
        bound = tolerance * (m**-0.5 + n**-0.5)
        if bound >= 1:
            continue
        if any(
            abs(target.counts[s] / m - source.counts[s] / n) > bound
            for s in range(_END_SYMBOL + 1)
        ):
            return False
        pairs.extend(
            (target.children[s], child)
            for s, child in source.children.items()
            if s in target.children
        )
    return True


def _fold(target: _State, source: _State) -> list[tuple[_State, int]]:
    """Merge the ``source`` subtree into the automaton at ``target`` and return the added edges."""
    pairs, added_edges = [(target, source)], []
    while pairs:
        target, source = pairs.pop()
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if symbol in target.children:
                pairs.append((target.children[symbol], child))
            else:
                target.children[symbol] = child
                added_edges.append((target, symbol))
    return added_edges


def _smoothed_probability(counts: Counter, symbol: int) -> float:
    return (counts[symbol] + _CLASS_PRIOR) / (
        counts.total() + _CLASS_PRIOR * (_END_SYMBOL + 1)
    )


def _emission_log_probs(class_counts: Counter, byte_counts: Counter) -> list[float]:
    prob_per_count = [
        _smoothed_probability(class_counts, symbol)
        / (class_counts[symbol] + _CHARACTER_PRIOR * _BYTE_TO_CLASS.count(symbol))
        for symbol in range(_END_SYMBOL)
    ]
    return [
        math.log(
            (byte_counts[b] + _CHARACTER_PRIOR) * prob_per_count[_BYTE_TO_CLASS[b]]
        )
        for b in range(256)
    ]
