"""Packing of documents into training sequences of fixed length.

Every task packs the documents of its own partition, so nothing is shuffled.  Full
windows are cut from long documents as they are.  The remainders, some hundred at
a time, are spread over windows by Karmarkar-Karp differencing: each starts as a
partial partition of its own, and the two most uneven ones are merged, the fullest
window of one with the emptiest of the other, until one is left.  If its fullest
window exceeds the limit, one more window is opened.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.llm.subwords import encoder, vocabulary_path
from opsframe.llm.text import chunks

WINDOW = 2048
END_ID = 1
# Remainders are dealt out together in groups of this many pieces, none
# longer than a third of a window: finer pieces level better.
GROUP = 256
PIECES_PER_WINDOW = 3


def spread(sizes: list[int], bins: int) -> tuple[np.ndarray, int]:
    """Divide pieces over ``bins`` by largest differencing; returns bins and the largest sum."""
    heap, merged = [], []
    for i, size in enumerate(sizes):
        sums = np.zeros(bins, np.int64)
        sums[0] = size
        heap.append((-size if bins > 1 else 0, i, sums))
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, i, a), (_, j, b) = heapq.heappop(heap), heapq.heappop(heap)
        sums = a + b[::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        merged.append((i, j, order))
        heapq.heappush(heap, (int(sums[-1] - sums[0]), len(sizes) + len(merged) - 1, sums))
    # Back from the last merge: where each partial partition's bins ended up.
    place = {heap[0][1]: np.arange(bins)}
    for k in range(len(merged) - 1, -1, -1):
        i, j, order = merged[k]
        own = np.empty(bins, np.int64)
        own[order] = place.pop(len(sizes) + k)
        place[i], place[j] = own, own[::-1]
    return np.array([place[i][0] for i in range(len(sizes))]), int(heap[0][2][0])


def windows_of(sizes: list[int], window: int) -> np.ndarray:
    """A window for each piece, none over ``window``, in as few as differencing needs."""
    count = -(-sum(sizes) // window)
    while True:
        where, largest = spread(sizes, count)
        if largest <= window:
            return where
        count += 1


class _Packer:
    """Pieces of one partition on their way into numbered sequences."""

    def __init__(self, first_sequence: int, window: int, schema: pa.Schema):
        self.sequence, self.window, self.schema = first_sequence, window, schema
        self.waiting: list[tuple] = []
        self.rows: list[tuple] = []

    def add(self, doc, ids: np.ndarray) -> None:
        full = len(ids) - len(ids) % self.window
        for at in range(0, full, self.window):
            self._put(doc, ids, at, self.window, self.sequence, 0)
            self.sequence += 1
        rest = len(ids) - full
        if rest:
            parts = -(-rest * PIECES_PER_WINDOW // self.window)
            cuts = [full + rest * k // parts for k in range(parts + 1)]
            self.waiting += [(doc, ids, a, b - a) for a, b in zip(cuts[:-1], cuts[1:])]
        if len(self.waiting) >= GROUP:
            self.level()

    def level(self) -> None:
        """Spread the waiting pieces over new sequences."""
        if not self.waiting:
            return
        where = windows_of([piece[3] for piece in self.waiting], self.window)
        filled = np.zeros(where.max() + 1, np.int64)
        for w, (doc, ids, at, size) in zip(where.tolist(), self.waiting):
            self._put(doc, ids, at, size, self.sequence + w, int(filled[w]))
            filled[w] += size
        self.sequence += len(filled)
        self.waiting = []

    def _put(self, doc, ids: np.ndarray, at: int, size: int, sequence: int, offset: int) -> None:
        self.rows.append((doc, at, size, ids[at:at + size].astype("<u4").tobytes(), len(ids), sequence, offset))

    def batch(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        columns = zip(*rows) if rows else [[]] * len(self.schema)
        return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, self.schema)], schema=self.schema)


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   tokenizers: str | None = None, window: int = WINDOW) -> DataFrame:
    """Cut documents into pieces and place these in sequences of at most ``window`` ids.

    A document's ids are those of its words followed by ``END_ID``; a null or empty
    text has only the latter.  Returns one row per piece: ``doc_id``, ``start``
    (ids of the document before it), ``length``, ``ids`` (little-endian unsigned
    32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset``.  Rows that
    share an id are packed as documents of their own; other columns are ignored.
    ``tokenizers`` is the vocabulary folder on every executor.
    """
    kind = dict(docs.dtypes)[id_col]
    spec = f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(vocabulary_path(tokenizers)).encode, None
        for batch in batches:
            if packer is None:
                types = [batch.schema.field(0).type, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 3]
                names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
                packer = _Packer(TaskContext.get().partitionId() << 40, window, pa.schema(list(zip(names, types))))
            names = batch.column(0).to_pylist()
            for c in chunks(batch.column(1)):
                ids, bounds = encode(c)
                for k in range(c.rows):
                    packer.add(names[c.first + k], np.append(ids[bounds[k]:bounds[k + 1]], np.uint32(END_ID)))
                yield packer.batch()
        if packer is not None:
            packer.level()
            yield packer.batch()

    return docs.select(id_col, text_col).mapInArrow(run, spec)


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document under ``root`` lies, with a checksum of its ids."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return pack_documents(docs).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
