"""Forward and backward recursions of a hidden Markov model over many sequences at once.

Sequences are slices of one flat array of symbols.  They are walked together,
longest first, so each step is a few matrix products over all sequences that
reach it.  State messages are scaled to sum to one at every step; the scales
multiply to the probability of the sequence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Model:
    """``start`` has one row per kind of sequence start, ``emit`` one row per symbol."""

    start: np.ndarray  # kinds x states
    move: np.ndarray   # states x states
    emit: np.ndarray   # symbols x states


def _steps(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequences from long to short, and how many of them reach each step."""
    order = np.argsort(-lengths, kind="stable")
    longest = int(lengths.max(initial=0))
    reach = np.searchsorted(-lengths[order], -np.arange(longest), side="left")
    return order, reach


def log_likelihoods(model: Model, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Natural logarithm of each sequence's probability; 0 for an empty one."""
    order, reach = _steps(lengths)
    at = starts[order]
    total = np.zeros(len(lengths))
    state = np.empty((0, 0))
    for step, active in enumerate(reach):
        seen = model.emit[symbols[at[:active] + step]]
        state = seen * (model.start[0] if step == 0 else state[:active] @ model.move)
        scale = state.sum(1)
        state /= scale[:, None]
        total[:active] += np.log(scale)
    result = np.empty_like(total)
    result[order] = total
    return result


def expected_counts(model: Model, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, kinds: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected visits of each state: at starts (by kind), in moves, and with each symbol."""
    order, reach = _steps(lengths)
    at, kind = starts[order], kinds[order]
    forward, scales = [], []
    for step, active in enumerate(reach):
        seen = model.emit[symbols[at[:active] + step]]
        state = seen * (model.start[kind[:active]] if step == 0 else forward[-1][:active] @ model.move)
        scale = state.sum(1, keepdims=True)
        forward.append(state / scale)
        scales.append(scale)
    states = model.move.shape[0]
    moves = np.zeros((states, states))
    visits = np.zeros((len(symbols), states), model.emit.dtype)
    backward = np.ones((0, states), model.emit.dtype)
    for step in range(len(reach) - 1, -1, -1):
        active = reach[step]
        ending = np.ones((active - len(backward), states), model.emit.dtype)
        backward = np.concatenate([backward, ending])
        where = at[:active] + step
        visits[where] = forward[step] * backward
        if step:
            ahead = model.emit[symbols[where]] * backward / scales[step]
            moves += forward[step - 1][:active].T @ ahead
            backward = ahead @ model.move.T
    begun = np.zeros(model.start.shape)
    some = lengths > 0
    np.add.at(begun, kinds[some], visits[starts[some]])
    by_symbol = np.stack([np.bincount(symbols, visits[:, k], len(model.emit)) for k in range(states)], 1)
    return begun, moves * model.move, by_symbol
