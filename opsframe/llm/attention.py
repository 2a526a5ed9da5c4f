"""A small causal self-attention model in numpy.

It reads a sequence of symbols and says how likely each next one is.  Every symbol in
the window so far offers a distribution of what comes after it: the last one of what comes next, the others
of what comes somewhere near.  One attention head weighs these offers, and that of the whole corpus,
by content and distance, and their weighted mean is the prediction.

The distributions are counts.  What is trained are the tables of queries and keys and the weights by distance.
Parts of a corpus can be trained on apart, from one start, and their models averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

WINDOW, STRIDE = 12, 10  # each window scores its last STRIDE symbols, a text's first window all
SIZE = 8
END = 0
TRAINED = ("query", "key", "distance", "alone")
BATCH = 1024
RATE = 0.02
TINY = 1e-30  # keeps what fades away from becoming so small that computing with it is slow


@dataclass
class Attention:
    query: np.ndarray      # symbols x SIZE
    key: np.ndarray        # symbols x SIZE
    distance: np.ndarray   # WINDOW
    alone: np.ndarray      # 1, the weight of the whole corpus
    follows: np.ndarray    # symbols x symbols, share of each next symbol
    near: np.ndarray       # symbols x symbols, share of each symbol within the window after
    usual: np.ndarray      # symbols, share in the corpus

    def trained(self) -> np.ndarray:
        return np.concatenate([getattr(self, n).ravel() for n in TRAINED])

    def with_trained(self, values: np.ndarray) -> Attention:
        """This model with other trained tables; they are views of ``values`` if these are float32."""
        parts, at = {n: getattr(self, n) for n in TRAINED}, 0
        for n, old in parts.items():
            parts[n] = values[at:at + old.size].reshape(old.shape).astype(np.float32, copy=False)
            at += old.size
        return Attention(**parts, follows=self.follows, near=self.near, usual=self.usual)


def untrained(next_counts: np.ndarray, near_counts: np.ndarray, seed: int = 1) -> Attention:
    """A model that knows these counts and weighs offers by distance only."""
    n = len(next_counts)
    usual = next_counts.sum(0) + 0.1
    usual = (usual / usual.sum()).astype(np.float32)
    share = lambda c, weight: ((c + weight * usual) / (c.sum(1, keepdims=True) + weight)).astype(np.float32)
    rng = np.random.default_rng(seed)
    small = lambda: (rng.standard_normal((n, SIZE)) * 0.1).astype(np.float32)
    distance = np.full(WINDOW, -3, np.float32)
    distance[0] = 0
    return Attention(small(), small(), distance, np.full(1, -3, np.float32), share(next_counts, 2), share(near_counts, 20), usual)


def text_windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over texts that lie one after another.

    Returns the position of every place in every window, whether a place is inside its
    text, and whether its prediction counts; each position counts exactly once.
    """
    n = np.maximum(1, -(-(lengths - (WINDOW - STRIDE)) // STRIDE))
    text = np.repeat(np.arange(len(lengths)), n)
    number = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    inner = number[:, None] * STRIDE + np.arange(WINDOW)
    inside = inner < lengths[text][:, None]
    counts = inside & ((number[:, None] == 0) | (np.arange(WINDOW) >= WINDOW - STRIDE))
    at = np.where(inside, inner + (np.cumsum(lengths) - lengths)[text][:, None], 0)
    return at, inside, counts


def shifted(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The symbol before each one, ``END`` before a text's first."""
    before = np.empty_like(symbols)
    before[1:] = symbols[:-1]
    before[np.cumsum(lengths) - lengths] = END
    return before


def near_pairs(symbols: np.ndarray, lengths: np.ndarray, n: int, out: np.ndarray | None = None) -> np.ndarray:
    """How often each symbol (column) comes 2 to WINDOW places after another (row) in the same text.

    The counts are added to ``out``, if given.
    """
    out = np.zeros((n, n), np.int64) if out is None else out
    before, text = shifted(symbols, lengths).astype(np.int64) * n, np.repeat(np.arange(len(lengths)), lengths)
    for lag in range(1, min(WINDOW, len(symbols))):
        np.add.at(out.reshape(-1), before[:-lag] + symbols[lag:], (text[lag:] == text[:-lag]).astype(np.int64))
    return out


def _columns(table: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The rows of ``table`` for symbols ``x``, with their numbers along the first axis."""
    return np.stack([column.take(x, mode="clip") for column in np.ascontiguousarray(table.T)])


def _offers(m: Attention, query: np.ndarray, key: np.ndarray, x: np.ndarray, y: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each place of the windows in turn, the weight of every offer and its probability for what came.

    ``x`` holds symbols and ``y`` the next ones, a column for each window.  A place has an offer from itself and
    each one before it, in their order, and last that of the whole corpus.  Places after a text's end need
    no mask: no earlier place looks at them.
    """
    rows = x * len(m.usual)
    for i in range(len(x)):
        weight, offer = np.empty((2, i + 2, x.shape[1]), np.float32)
        np.einsum("dw,djw->jw", query[:, i], key[:, :i + 1], out=weight[:-1])
        weight[:-1] += m.distance[i::-1, None]
        weight[-1] = m.alone
        weight -= weight.max(0)
        np.exp(weight, out=weight)
        cells = rows[:i + 1] + y[i]
        np.take(m.near, cells[:i], out=offer[:i], mode="clip")
        np.take(m.follows, cells[i], out=offer[i], mode="clip")
        np.take(m.usual, y[i], out=offer[-1], mode="clip")
        yield weight, offer


def next_log10(m: Attention, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """log10 probability of each symbol given those before it in its window."""
    at, _, counts = text_windows(lengths)
    symbols = symbols.astype(np.int64)
    before, out = shifted(symbols, lengths), np.empty(len(symbols), np.float32)
    for k in range(0, len(at), 2 * BATCH):
        places, scored = np.ascontiguousarray(at[k:k + 2 * BATCH].T), counts[k:k + 2 * BATCH].T
        x, y = before[places], symbols[places]
        for i, (weight, offer) in enumerate(_offers(m, _columns(m.query, x), _columns(m.key, x), x, y)):
            p = np.einsum("jw,jw->w", weight, offer) / weight.sum(0)
            out[places[i][scored[i]]] = p[scored[i]]
    return np.log(out) / np.float32(np.log(10))


class Trainer:
    """Fits a model by Adam to batches of windows, and keeps the mean of all its steps."""

    def __init__(self, start: Attention):
        self.values, self.slope = start.trained(), np.zeros_like(start.trained())
        self.model, self.slopes = start.with_trained(self.values), start.with_trained(self.slope)
        self.steps, self.total = 0, np.zeros(len(self.values))
        self.mean, self.spread = np.zeros((2, len(self.values)), np.float32)

    def learn(self, symbols: np.ndarray, lengths: np.ndarray, share: float, rng: np.random.Generator) -> None:
        """One pass over a share of the windows of some texts, each ending in ``END``."""
        at, inside, _ = text_windows(lengths)
        symbols = symbols.astype(np.int64)
        before = shifted(symbols, lengths)
        chosen = rng.permutation(np.flatnonzero(rng.random(len(at)) < share))
        for k in range(0, len(chosen), BATCH):
            some = chosen[k:k + BATCH]
            places = np.ascontiguousarray(at[some].T)
            self._step(before[places], symbols[places], inside[some].T)

    def _step(self, x: np.ndarray, y: np.ndarray, real: np.ndarray) -> None:
        m = self.model
        query, key = _columns(m.query, x), _columns(m.key, x)
        by_query, by_key = np.empty_like(query), np.empty_like(key)
        slope = np.zeros((WINDOW, *x.shape), np.float32)
        distance, alone, share = np.zeros(WINDOW), np.zeros(1), real / np.float32(real.sum())
        for i, (weight, offer) in enumerate(_offers(m, query, key, x, y)):
            found = np.einsum("jw,jw->w", weight, offer)
            weight *= (found / weight.sum(0) - offer) * (share[i] / found)
            slope[i, :i + 1] = weight[:-1]
            sums = weight.sum(1)
            distance[:i + 1] += sums[-2::-1]
            alone += sums[-1]
            np.einsum("jw,djw->dw", weight[:-1], key[:, :i + 1], out=by_query[:, i])
        for j in range(WINDOW):
            np.einsum("iw,diw->dw", slope[j:, j], query[:, j:], out=by_key[:, j])
        self.slopes.alone[:], self.slopes.distance[:] = alone, distance
        for table, by_place in ((self.slopes.query, by_query), (self.slopes.key, by_key)):
            for column, part in zip(table.T, by_place):
                column[:] = np.bincount(x.ravel(), part.ravel(), len(table))
        self.steps += 1
        self.mean += 0.1 * (self.slope + TINY - self.mean)
        self.spread += 0.01 * (self.slope * self.slope + TINY - self.spread)
        self.values -= RATE / (1 - 0.9**self.steps) * self.mean / (np.sqrt(self.spread / (1 - 0.99**self.steps)) + 1e-6)
        self.total += self.values
