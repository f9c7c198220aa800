"""A hidden Markov model over numbered symbols: expected counts and exact likelihood.

All sequences of a batch advance together, one symbol a step, so a step is a few array
operations however many sequences there are.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Sequences are cut into pieces of this length for training, not for scoring.
PIECE = 64


class Model(NamedTuple):
    start: np.ndarray  # states
    turns: np.ndarray  # states x states
    shows: np.ndarray  # symbols x states

    def usual(self) -> np.ndarray:
        """How likely each state is in the middle of a sequence."""
        state = np.full(len(self.start), 1 / len(self.start))
        for _ in range(50):
            state = state @ self.turns
        return state


def from_counts(start: np.ndarray, turns: np.ndarray, shows: np.ndarray) -> Model:
    """The most likely model for expected counts, with a little weight for what never occurred."""
    overall = shows.sum(axis=1, keepdims=True) + 0.5
    shows = shows + 0.5 * overall / overall.sum()
    start, turns = start + 0.1, turns + 0.1
    return Model(start / start.sum(), turns / turns.sum(axis=1, keepdims=True), shows / shows.sum(axis=0))


def first_guess(symbols: np.ndarray, n_symbols: int, states: int) -> Model:
    """A start for training: the symbols' frequencies, shifted at random for each state."""
    random = np.random.default_rng(11)
    seen = np.bincount(symbols, minlength=n_symbols)[:, None] * random.uniform(0.2, 1.8, (n_symbols, states))
    return from_counts(np.ones(states), np.ones((states, states)) + 8 * states * np.eye(states), seen)


def expected_counts(model: Model, symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected counts of starts, turns and shown symbols: one pass of Baum-Welch over the sequences."""
    n_symbols, states = model.shows.shape
    lengths = np.diff(bounds)
    pieces = -(-lengths // PIECE)
    first = np.zeros(pieces.sum(), bool)
    first[(np.cumsum(pieces) - pieces)[pieces > 0]] = True
    place = np.arange(len(first)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = np.repeat(bounds[:-1], pieces) + place * PIECE
    left = np.minimum(np.repeat(bounds[1:], pieces) - begin, PIECE)
    inside = np.arange(PIECE)[:, None] < left[None, :]
    rows = np.where(inside, np.append(symbols, 0)[np.minimum(begin + np.arange(PIECE)[:, None], len(symbols))], n_symbols)
    shows = np.vstack([model.shows, np.ones(states)]).astype(np.float32)  # after the end, anything goes
    turns = model.turns.astype(np.float32)

    ahead = np.empty((PIECE, len(first), states), np.float32)
    scale = np.empty((PIECE, len(first), 1), np.float32)
    state = np.where(first[:, None], model.start, model.usual()).astype(np.float32)
    for t in range(PIECE):
        state = (state @ turns if t else state) * shows[rows[t]]
        scale[t] = state.sum(axis=1, keepdims=True)
        state = state / scale[t]
        ahead[t] = state
    turned, behind = np.zeros((states, states)), np.ones((len(first), states), np.float32)
    for t in range(PIECE - 1, 0, -1):
        shown = shows[rows[t]] * behind / scale[t]
        turned += (ahead[t - 1] * inside[t][:, None]).T @ shown
        ahead[t] *= behind
        behind = shown @ turns.T
    ahead[0] *= behind
    flat = rows.ravel()
    shown = np.stack([np.bincount(flat, ahead[:, :, k].ravel(), n_symbols + 1)[:n_symbols] for k in range(states)], axis=1)
    return ahead[0][first].sum(axis=0), turned * model.turns, shown


def log10_likelihood(model: Model, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Exact log10 probability of each whole sequence, by the scaled forward recursion."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = bounds[:-1][order], lengths[order]
    total = np.zeros(len(order))
    state = np.tile(model.start, (len(order), 1))
    running = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    for t, n in enumerate(running.tolist()):
        state = (state[:n] @ model.turns if t else state[:n]) * model.shows[symbols[begin[:n] + t]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[:n] += np.log10(scale)
    result = np.empty(len(order))
    result[order] = total
    return result
