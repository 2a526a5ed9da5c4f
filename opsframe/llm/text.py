"""Vectorised reading of text columns inside Arrow tasks.

A *word* is a maximal run of characters other than the space and the control
characters tab to carriage return.  Those are single bytes in UTF-8, so texts
are split, folded and hashed as byte arrays, several documents at a time.
Hashes are 64 bits wide and depend on nothing but the bytes, so every task
of a job, and every later run, computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Texts are taken this many bytes at a time; one longer text is taken alone.
CHUNK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers."""
    steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(steps + np.uint64(seed)) | np.uint64(1)


_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A"):ord("Z") + 1] += 32
# The first n bytes of a little-endian 64-bit number.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_FACTOR = np.uint64(0x9FB21C651E98DF25)


@dataclass
class Chunk:
    """Some consecutive texts of a batch as one byte array."""

    first: int            # row of the first text in its batch
    data: np.ndarray      # uint8, the texts one after another
    bounds: np.ndarray    # int64, where each text begins, and the end

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def per_text(self, at: np.ndarray) -> np.ndarray:
        """How many of the sorted byte positions ``at`` lie in each text."""
        return np.diff(np.searchsorted(at, self.bounds))

    def text_of(self, at: np.ndarray) -> np.ndarray:
        """The text, counted within the chunk, that holds each byte position."""
        return np.searchsorted(self.bounds, at, side="right") - 1


def chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a string column into chunks of whole texts; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1)
        yield Chunk(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def words(c: Chunk, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends (exclusive) in the chunk's bytes.

    ``gaps`` tells for each byte value whether it separates words.
    """
    solid = ~gaps[c.data]
    edge = np.zeros(len(c.data) + 1, bool)
    edge[c.bounds] = True
    before = np.ones(len(c.data), bool)
    before[1:] = ~solid[:-1]
    after = np.ones(len(c.data), bool)
    after[:-1] = ~solid[1:]
    return np.flatnonzero(solid & (before | edge[:-1])), np.flatnonzero(solid & (after | edge[1:])) + 1


def eight_bytes(data: np.ndarray, fold: bool) -> np.ndarray:
    """For each position the eight bytes from there on as one number, zeros after the end."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = _FOLDED.take(data) if fold else data
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool) -> np.ndarray:
    """A 64-bit hash of each span of bytes, eight bytes a step; ``fold`` takes A-Z as a-z."""
    eight = eight_bytes(data, fold)
    left = ends - starts
    out = mix(left)
    rows = np.flatnonzero(left)
    at, left = starts[rows], left[rows]
    while len(rows):
        value = (out[rows] ^ (eight[at] & FIRST_BYTES[np.minimum(left, 8)])) * _FACTOR
        out[rows] = value ^ (value >> np.uint64(32))
        more = np.flatnonzero(left > 8)
        rows, at, left = rows[more], at[more] + 8, left[more] - 8
    return mix(out)


def by_hash(hashes: np.ndarray) -> np.ndarray:
    """An order that sorts hashes by all but their lowest bits.

    Much faster than ``np.argsort``, since plain numbers are sorted: places in the low bits, hashes above.
    """
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    return (np.sort(hashes & ~low | np.arange(len(hashes), dtype=np.uint64)) & low).astype(np.int64)


def find(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """``np.searchsorted`` for many hashes in any order, which are looked up nearly in order."""
    at, out = by_hash(hashes), np.empty(len(hashes), np.int64)
    out[at] = np.searchsorted(known, hashes[at])
    return out


def repeats(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of one occurrence of each hash, and how often it occurs.

    Hashes that differ in the lowest bits only may come in several parts.
    """
    at = by_hash(hashes)
    found = hashes[at]
    first = np.flatnonzero(np.diff(found, prepend=~found[:1]))
    return at[first], np.diff(first, append=len(at))


def windows(hashes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` consecutive words that lies in one text.

    ``text`` says which text each word belongs to.  Returns the index of each
    run's first word and its hash.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k, factor in enumerate(constants(size, 3)):
        total += hashes[k:k + n] * factor
    whole = np.flatnonzero(text[:n] == text[size - 1:])
    return whole, mix(total[whole])
