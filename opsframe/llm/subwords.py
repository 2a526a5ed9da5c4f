"""Subword ids of whole text columns, encoding each distinct word once.

The word-level BPE vocabularies used here never look across white space, so a
text's ids are those of its words in a row.  Most words of a corpus are repeats:
a worker keeps what it has encoded, also from one task to the next, and hands
only new words to the tokenizer.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

from opsframe.llm.text import Chunk, span_hashes, words

VOCABULARY = "word_bpe_49k.json"
# Words that a worker keeps; they are found by hash in a table of SLOTS places.  Each
# word has two of them, and if both are taken it replaces the one in its second.
SLOTS = 1 << 22
MAX_KNOWN_WORDS = 2_000_000
_SIZE_BITS = np.uint64(28)


def vocabulary_path(folder: str | None = None) -> str:
    """The word-level BPE file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class SubwordEncoder:
    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        for piece, i in vocabulary.items():
            self.ends_word[i] = piece.endswith("</w>")
        self._forget()

    def _forget(self) -> None:
        self.known = 0
        self.hashes = np.zeros(SLOTS, np.uint64)
        self.spans = np.zeros(SLOTS, np.uint64)  # where a word's ids begin, and how many they are
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def encode(self, c: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the chunk's texts in a row, and where each text begins, and the end."""
        start, _, ids, before = self.encode_words(c)
        return ids, before[np.searchsorted(start, c.bounds)]

    def encode_words(self, c: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start and hash of each word, all ids in a row, and where each word's begin, and the end."""
        if self.known > MAX_KNOWN_WORDS:
            self._forget()
        start, end = words(c)
        hashes = span_hashes(c.data, start, end, fold=True)
        slots = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        spans = self.spans[slots]
        new = np.flatnonzero(self.hashes[slots] != hashes)
        slots[new] = (hashes[new] >> np.uint64(32)) & np.uint64(SLOTS - 1)
        spans[new] = self.spans[slots[new]]
        new = new[self.hashes[slots[new]] != hashes[new]]
        if len(new):
            _, first, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            first, raw = new[first], c.data.tobytes().lower()
            learnt = self._learn([raw[a:b].decode() for a, b in zip(start[first].tolist(), end[first].tolist())])
            free = (hashes[first] & np.uint64(SLOTS - 1)).astype(np.int64)
            kept = np.where(self.hashes[free] == 0, free, slots[first])
            self.hashes[kept], self.spans[kept] = hashes[first], learnt
            # Of two new words with one slot the last is kept, with its own ids.
            spans[new] = learnt[which]
        sizes = (spans & ((np.uint64(1) << _SIZE_BITS) - np.uint64(1))).astype(np.int64)
        before = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(before[-1])
        at += np.repeat((spans >> _SIZE_BITS).astype(np.int64) - before[:-1], sizes)
        return start, hashes, self.ids.take(at), before

    def _learn(self, new: list[str]) -> np.ndarray:
        """Encode words, keep their ids, and return where these are."""
        starts, sizes, done = np.zeros(len(new), np.uint64), np.zeros(len(new), np.uint64), np.zeros(len(new), bool)
        # Letters give one run that the vocabulary ends with </w>, letters and a point two.
        # Such words are encoded many at a time; the rest one by one.
        letters = [i for i, w in enumerate(new) if w.isalpha()]
        stops = [i for i, w in enumerate(new) if w[-1] in ".," and w[:-1].isalpha()]
        for group, runs in ((letters, 1), (stops, 2)):
            for k in range(0, len(group), 500):
                some = group[k:k + 500]
                ids = np.array(self._ids([" ".join([new[i] for i in some])])[0], np.uint32)
                ends = np.flatnonzero(self.ends_word[ids])[runs - 1::runs] + 1
                if len(ends) == len(some) and ends[-1] == len(ids):
                    starts[some] = self._keep(ids) + np.concatenate([[0], ends[:-1]])
                    sizes[some], done[some] = np.diff(ends, prepend=0), True
        rest = np.flatnonzero(~done).tolist()
        for i, ids in zip(rest, self._ids([new[i] for i in rest])):
            starts[i], sizes[i] = self._keep(np.array(ids, np.uint32)), len(ids)
        self.known += len(new)
        return starts << _SIZE_BITS | sizes

    def _keep(self, ids: np.ndarray) -> int:
        start, self.used = self.used, self.used + len(ids)
        if self.used > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(ids)), np.uint32)])
        self.ids[start:self.used] = ids
        return start

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=1)
def encoder(path: str) -> SubwordEncoder:
    """The encoder of this worker process, kept between its tasks."""
    return SubwordEncoder(path)
