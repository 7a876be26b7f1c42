"""Probabilistic automata for token formats, inferred by ALERGIA (Carrasco and Oncina, 1994).

The algorithm builds a prefix tree from the examples and merges states whose suffix distributions are statistically
indistinguishable. Transitions are keyed by character class, so few examples are needed. Each state also tracks
per-character frequencies, which preserves fixed literal prefixes.
"""

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Self

import numpy as np

from routerisk.llm.words import counts_to_offsets

_CHAR_CLASSES = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
    *"+/_.=-",
)

# All valid token characters, plus a space as the end-of-token symbol.
ALPHABET = "".join(_CHAR_CLASSES) + " "
END_SYMBOL = len(ALPHABET) - 1

_SYMBOL_TO_CLASS = np.repeat(
    np.arange(len(_CHAR_CLASSES) + 1), [*map(len, _CHAR_CLASSES), 1]
)
_BYTE_TO_SYMBOL = np.array([ALPHABET.find(chr(byte)) for byte in range(256)])


def encode_tokens(tokens: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Encode tokens as a flat symbol array and token offsets. Each token is terminated by the end symbol."""
    symbols = _BYTE_TO_SYMBOL[
        np.frombuffer("".join(f"{token} " for token in tokens).encode(), np.uint8)
    ]
    return symbols, counts_to_offsets([len(token) + 1 for token in tokens])


@dataclass(frozen=True)
class Automaton:
    """Transition and log-probability tables, indexed by state and symbol. State 0 is the initial state."""

    successors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def infer(cls, examples: Sequence[str], significance: float = 1e-4) -> Self:
        """Infer an automaton from examples, merging states unless they differ at the given `significance` level."""
        states = _merge_states(
            _build_prefix_tree(examples), math.sqrt(math.log(2 / significance) / 2)
        )
        successors = np.zeros((len(states), len(ALPHABET)), np.int32)
        counts = np.zeros(successors.shape)
        for state_id, state in enumerate(states):
            for class_id, child in state.children.items():
                successors[state_id, _SYMBOL_TO_CLASS == class_id] = states.index(child)
            # Smoothing: spread one pseudocount over each observed class. Unseen classes keep zero probability.
            for class_id in state.classes:
                counts[state_id, _SYMBOL_TO_CLASS == class_id] = 1 / np.count_nonzero(
                    _SYMBOL_TO_CLASS == class_id
                )
            counts[state_id, list(state.symbols)] += list(state.symbols.values())
        with np.errstate(divide="ignore"):
            return cls(successors, np.log(counts / counts.sum(axis=1, keepdims=True)))

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each encoded token, or -inf if the automaton cannot generate it."""
        totals = np.zeros(len(offsets) - 1)
        indices = np.arange(len(totals))
        positions = offsets[:-1]
        states = np.zeros(len(totals), np.int32)
        while len(indices):
            inputs = symbols[positions]
            totals[indices] += self.log_probabilities[states, inputs]
            active = (inputs != END_SYMBOL) & np.isfinite(totals[indices])
            indices = indices[active]
            positions = positions[active] + 1
            states = self.successors[states, inputs][active]
        return totals


@dataclass(eq=False)
class _State:
    symbols: Counter = field(default_factory=Counter)
    classes: Counter = field(default_factory=Counter)
    children: dict[int, "_State"] = field(default_factory=dict)


def _build_prefix_tree(examples: Sequence[str]) -> _State:
    state = root = _State()
    symbols = encode_tokens(examples)[0]
    for symbol, class_id in zip(symbols.tolist(), _SYMBOL_TO_CLASS[symbols].tolist()):
        state.symbols[symbol] += 1
        state.classes[class_id] += 1
        if symbol != END_SYMBOL and class_id not in state.children:
            state.children[class_id] = _State()
        state = root if symbol == END_SYMBOL else state.children[class_id]
    return root


def _merge_states(root: _State, tolerance: float) -> list[_State]:
    states = [root]
    while frontier := [
        (s, class_id)
        for s in states
        for class_id, child in s.children.items()
        if child not in states
    ]:
        parent, class_id = max(frontier, key=lambda edge: edge[0].classes[edge[1]])
        child = parent.children[class_id]
        # Try the parent first: a low-count state is compatible with any state, but most likely continues its parent.
        target = next(
            (
                state
                for state in [parent, *states]
                if _are_compatible(state, child, tolerance)
            ),
            None,
        )
        if target is None:
            states.append(child)
        else:
            parent.children[class_id] = target
            _merge_subtree(child, target)
    return states


def _are_compatible(target: _State, subtree: _State, tolerance: float) -> bool:
    """Check whether the class frequencies of two states and their descendants agree within the Hoeffding bound."""
    stack = [(target, subtree)]
    while stack:
        left, right = stack.pop()
        n_left, n_right = left.classes.total(), right.classes.total()
        bound = tolerance * (n_left**-0.5 + n_right**-0.5)
        class_ids = left.classes.keys() | right.classes.keys()
        if any(
            abs(left.classes[c] / n_left - right.classes[c] / n_right) > bound
            for c in class_ids
        ):
            return False
        stack += [
            (left.children[c], child)
            for c, child in right.children.items()
            if c in left.children
        ]
    return True


def _merge_subtree(subtree: _State, target: _State) -> None:
    stack = [(subtree, target)]
    while stack:
        source, target = stack.pop()
        target.symbols.update(source.symbols)
        target.classes.update(source.classes)
        for class_id, child in source.children.items():
            if class_id in target.children:
                stack.append((child, target.children[class_id]))
            else:
                target.children[class_id] = child
