"""Texts that share most of their five-word shingles, found exactly.

Two shingle sets can only reach a Jaccard similarity of ``t`` if each has one of its
first ``n - ceil(t * n) + 1`` shingles, in any common order, in common with the other.
That splits the join: documents meet where they share such a shingle.  Very
frequent shingles come last in the order, so a passage that half the corpus quotes
brings together only documents that consist of little else.  With prefixes that are longer by
``n // SPARE``, a similar pair has more than ``n / SPARE`` of these shingles in common, ``n`` being the
smaller set.  So two documents that quote one sentence are told apart by counting, before
anything wider than their ids travels, and sets of too different sizes never meet.

Within a meeting, documents are points: their shingles are hashed into groups and
counted.  The overlap of two sets is at most the sum of the smaller counts, and for two
boxes of an R-tree over such points at most the sum of the smaller upper corners.
Pairs that pass are verified on their texts.  This runs twice: first every document is
compared with the smallest one it meets, which unites groups of copies in a number of
pairs that grows with their size and not its square; then the tree joins
what met but is not united yet.  Of these pairs, each group under way tries a few at a
time, so a large group of copies needs about as many comparisons as it has texts.  Equal
sets are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.llm.components import components
from opsframe.llm.storage import stored
from opsframe.llm.text import Chunk, chunks, mix, span_hashes, windows, words

SHINGLE = 5
MIN_PERCENT = 75       # of the union
SPARE = 50             # a shingle more in each prefix, and in common, for so many in a set
GROUPS = 512           # coordinates of a document's point
FANOUT = 64            # points in a leaf of the tree
FREQUENT = 32            # texts that hold a frequent shingle, or more if too many would be
MAX_FREQUENT = 1_000_000  # shingles that every task gets as frequent ones, 8 bytes each
MAX_COUNT = 255         # stands for itself and all larger counts
POSTINGS_PER_PART = 4_000_000
SHINGLES_AT_ONCE = 5_000_000
PICKS = 4               # pairs that each group tries first: enough to unite most of a large one
MORE_PICKS = 16         # times as many in each further round
MEETING = 16_384        # points that a tree holds at most, 8 MB, or somewhat more by chance
SLOTS = 1 << 26         # bits that tell documents in pairs from most others, 8 MB


def shingle_hashes(c: Chunk, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every shingle of a chunk; A-Z count as a-z.

    A text with fewer words has one, made of all of them.
    """
    start, end = words(c)
    text, hashes = c.text_of(start), span_hashes(c.data, start, end, fold=True)
    first, out = windows(hashes, text, size)
    n = np.bincount(text, minlength=c.rows)
    short = np.flatnonzero((n > 0) & (n < size))
    if not len(short):
        return out, text[first]
    begins = np.cumsum(n) - n
    whole = [mix(np.array([sum(int(h) * (2 * k + 3) for k, h in enumerate(hashes[begins[t]:begins[t] + n[t]])) % 2**64], np.uint64))[0]
             for t in short]
    return np.concatenate([out, np.array(whole, np.uint64)]), np.concatenate([text[first], short])


def shingle_sets(c: Chunk, last: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text of a chunk in a row, and where each text begins, and the end.

    They are in order of hash, those in the sorted array ``last`` behind the others.
    """
    hashes, text = shingle_hashes(c)
    keys = [hashes, text]
    if last is not None and len(last):
        keys.insert(1, last[np.minimum(np.searchsorted(last, hashes), len(last) - 1)] == hashes)
    order = np.lexsort(keys)
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(c.rows + 1))


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of the most frequent shingles of all texts in ``text``.

    Counts only shingles that occur twice within some thousand texts, as the frequent
    ones do.  They only set an order, so no result depends on missing one, and
    their number has a bound.
    """
    def repeated(parts: list[np.ndarray]) -> pa.RecordBatch:
        h, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *parts]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(h[n > 1].view(np.int64)), pa.array(n[n > 1])], ["h", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[np.ndarray] = []
        for batch in batches:
            for c in chunks(batch.column(0)):
                parts.append(shingle_hashes(c)[0])
                if sum(map(len, parts)) > SHINGLES_AT_ONCE:
                    yield repeated(parts)
                    parts = []
        yield repeated(parts)

    found = docs.select("text").mapInArrow(run, "h bigint, n bigint").groupBy("h").agg(F.sum("n").alias("n"))
    found = stored(found.filter(F.col("n") >= FREQUENT), "frequent-shingles")
    # Powers of two of the counts, from the highest on, as long as they fit.
    least, room = 62, MAX_FREQUENT
    for power, size in sorted(found.groupBy(F.floor(F.log2("n")).alias("p")).count().collect(), reverse=True):
        room -= size
        if room < 0:
            break
        least = power
    return np.sort(found.filter(F.col("n") >= 2**least).select("h").toArrow()["h"].to_numpy().view(np.uint64))


def _sketches(docs: DataFrame, last: np.ndarray) -> DataFrame:
    """``id``, set size ``n``, digest ``h1`` and ``h2``, point ``counts`` and ``prefix`` of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(last)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for c in chunks(batch.column(1)):
                h, bounds = shingle_sets(c, shared.value)
                n = np.diff(bounds)
                # Sums over each text; a signed zero in front would turn them into floats.
                total, again = (np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)]) for x in (h, mix(h)))
                group = np.repeat(np.arange(c.rows), n) * GROUPS + (mix(h) >> np.uint64(55)).astype(np.int64)
                counts = np.bincount(group, minlength=c.rows * GROUPS)
                counts = np.minimum(counts, MAX_COUNT).astype(np.uint8).reshape(c.rows, GROUPS)
                keep = n + (-n * MIN_PERCENT // 100) + 1 + n // SPARE  # n - ceil(t n) + 1, and the spare ones
                token = h.astype(np.uint32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(c.first, c.rows), pa.array(n),
                    *(pa.array((x[bounds[1:]] - x[bounds[:-1]]).view(np.int64)) for x in (total, again)),
                    pa.array([row.tobytes() for row in counts]),
                    pa.array([token[a:a + k].tobytes() if m else b"" for a, k, m in zip(bounds, keep, n)]),
                ], ["id", "n", "h1", "h2", "counts", "prefix"])

    return docs.mapInArrow(run, "id bigint, n bigint, h1 bigint, h2 bigint, counts binary, prefix binary")


def _meetings(sketches: DataFrame, ids: DataFrame) -> DataFrame:
    """``token``, ``id``, ``n``, ``least`` (the smallest id) and its ``least_n`` wherever documents of ``ids`` share a prefix shingle.

    Documents with one shingle meet apart where a gap in size separates them.  The ``token`` is a hash of all
    ids that meet, so it repeats where the same documents share several shingles.
    Postings travel as arrays, a row for each batch and range of tokens.
    """
    parts = int(sketches.agg(F.sum(F.length("prefix"))).first()[0] or 0) // 4 // POSTINGS_PER_PART + 1
    parts = max(parts, int(sketches.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = batch.column(1).to_pylist()
            token = np.frombuffer(b"".join(prefixes), np.uint32)
            owner = np.repeat(np.arange(len(batch), dtype=np.uint32), [len(p) // 4 for p in prefixes])
            ids, n = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            part = token % parts
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            for p in np.flatnonzero(np.diff(cuts)):
                own = order[cuts[p]:cuts[p + 1]]
                who, times = np.unique(owner[own], return_counts=True)  # the owners are in order
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x]) for x in (int(p), token[own].tobytes(), times.astype(np.uint32).tobytes(),
                                             ids[who].tobytes(), n[who].astype(np.uint32).tobytes())],
                    ["part", "tokens", "times", "ids", "sizes"])

    def meet(key: tuple, table: pa.Table) -> pa.Table:
        def joined(column: str, kind: type) -> np.ndarray:
            return np.concatenate([np.frombuffer(x, kind) for x in table[column].to_pylist()])

        tokens, times = joined("tokens", np.uint32), joined("times", np.uint32)
        ids, n = (np.repeat(x, times) for x in (joined("ids", np.int64), joined("sizes", np.uint32).astype(np.int64)))
        order = np.lexsort([n, tokens])
        tokens, ids, n = tokens[order], ids[order], n[order]
        apart = (tokens[1:] != tokens[:-1]) | (100 * n[:-1] < MIN_PERCENT * n[1:])
        starts = np.flatnonzero(np.concatenate([[True], apart]))
        size = np.diff(starts, append=len(tokens))
        met = np.repeat(size > 1, size)
        ids, n, size = ids[met], n[met], size[size > 1]
        starts = np.cumsum(size) - size
        least = np.lexsort([ids, np.repeat(starts, size)])[starts]  # the first of each meeting by id
        who = np.add.reduceat(mix(ids), starts).view(np.int64)
        return pa.table({"token": np.repeat(who, size), "id": ids, "n": n,
                         "least": np.repeat(ids[least], size), "least_n": np.repeat(n[least], size)})

    dealt = sketches.select("id", "prefix", "n").join(ids, "id", "left_semi") \
        .mapInArrow(deal, "part bigint, tokens binary, times binary, ids binary, sizes binary")
    return dealt.groupBy("part").applyInArrow(meet, "token bigint, id bigint, n bigint, least bigint, least_n bigint")


def _stars(met: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of the smallest id ``a`` of meetings and a document ``b`` that often meets it.

    A similar pair that meets too rarely in this way is left to the tree.
    """
    smaller, larger = F.least("n", "least_n"), F.greatest("n", "least_n")
    pairs = met.filter(F.col("least") < F.col("id")).filter(100 * smaller >= MIN_PERCENT * larger) \
        .groupBy(F.col("least").alias("a"), F.col("id").alias("b")).agg(F.count("*").alias("times"), F.min(smaller).alias("n"))
    return pairs.filter(F.col("times") * SPARE > F.col("n")).select("a", "b")


def enough(overlap, n, m):
    """Whether an overlap can make two sets of ``n`` and ``m`` similar enough."""
    return (100 + MIN_PERCENT) * overlap >= MIN_PERCENT * (n + m)


def may_be_similar(x: np.ndarray, y: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Bound the overlap by points (or upper corners of boxes) ``x`` and ``y``, row by row."""
    least = np.minimum(x, y)
    return enough(least.sum(1, dtype=np.int64), n, m) | (least.max(1) == MAX_COUNT)


def tree_join(points: np.ndarray, n: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of points of different groups whose sets may be similar, by a packed R-tree.

    Points are sorted by set size and cut into leaves; each level's boxes hold ``FANOUT`` of
    the level below.  Only upper corners and size ranges matter for the bound.
    """
    order = np.lexsort([group, n])
    points, n, group = points[order], n[order], group[order]
    levels = [(points, n, n)]
    while len(levels[-1][1]) > FANOUT:
        top, low, high = levels[-1]
        cuts = np.arange(0, len(low), FANOUT)
        levels.append((np.maximum.reduceat(top, cuts), np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)))
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def join(level: int, a: int, b: int) -> None:
        """Join the children of boxes ``a`` and ``b``, which lie one level above."""
        top, low, high = levels[level]
        i, j = slice(a * FANOUT, (a + 1) * FANOUT), slice(b * FANOUT, (b + 1) * FANOUT)
        fits = 100 * high[i][:, None] >= MIN_PERCENT * low[j]  # i never holds larger sets than j
        p, q = np.nonzero(fits)
        p, q = p + i.start, q + j.start
        keep = p <= q if level else (p < q) & (group[p] != group[q])
        p, q = p[keep], q[keep]
        for k in range(0, len(p), 4096):
            x, y = p[k:k + 4096], q[k:k + 4096]
            may = may_be_similar(top[x], top[y], low[x], low[y])
            if level:
                for u, v in zip(x[may].tolist(), y[may].tolist()):
                    join(level - 1, u, v)
            else:
                found.append((x[may], y[may]))

    join(len(levels) - 1, 0, 0)
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(order[np.concatenate(side)] for side in zip(*found))


def _in_small_meetings(met: DataFrame) -> DataFrame:
    """``met`` with large meetings dealt to several smaller ones, each under a ``token`` of its own.

    Documents of a large meeting fall into cells by their id, and every two cells meet.  So all its
    pairs still come together, but no task holds more than two cells of it at a time.
    """
    cells = F.ceil(F.col("size") * 2 / MEETING)
    own = F.pmod(F.xxhash64("id"), F.col("cells"))
    small = met.filter(F.col("size") <= MEETING).drop("size")
    large = met.filter(F.col("size") > MEETING).withColumn("cells", cells).withColumn("own", own)
    large = large.withColumn("other", F.explode(F.expr("sequence(0L, cells - 1)"))).filter("own != other")
    return small.unionByName(large.withColumn("token", F.xxhash64("token", F.least("own", "other"), F.greatest("own", "other")))
                             .select(small.columns))


def _candidates(met: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of different ``label`` that the tree finds often enough among documents with a common token.

    Each meeting counts ``times``.  Pairs may be counted too often, never too rarely.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(batches, [None]):
            table = pa.Table.from_batches([batch]) if batch is not None else None
            if rest is not None:
                table = pa.concat_tables([rest, table]) if table is not None else rest
            if table is None or not len(table):
                continue
            token = table["token"].to_numpy()
            # The last token of a batch may go on in the next.
            whole = len(token) if batch is None else int(np.searchsorted(token, token[-1]))
            rest = table.slice(whole)
            if whole:
                yield from _join_runs(table.slice(0, whole), token[:whole])

    sorted_ = met.repartition("token").sortWithinPartitions("token", "id")
    found = sorted_.select("token", "id", "label", "n", "counts", "times").mapInArrow(run, "a bigint, b bigint, n bigint, times bigint")
    found = found.groupBy("a", "b").agg(F.sum("times").alias("times"), F.min("n").alias("n"))
    return found.filter(F.col("times") * SPARE > F.col("n")).select("a", "b")


def _join_runs(table: pa.Table, token: np.ndarray) -> Iterator[pa.RecordBatch]:
    ids, label, n, times = (table[c].to_numpy() for c in ("id", "label", "n", "times"))
    points = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint8).reshape(-1, GROUPS)
    cuts = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1], [True]]))
    pairs = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        i, j = tree_join(points[a:b], n[a:b], label[a:b])
        x, y = ids[a:b][i], ids[a:b][j]
        pairs.append(np.stack([np.minimum(x, y), np.maximum(x, y), np.minimum(n[a:b][i], n[a:b][j]), times[a:b][i]]))
    found = pa.table(dict(zip(["a", "b", "n", "times"], np.concatenate(pairs, axis=1)))).group_by(["a", "b"])
    found = found.aggregate([("n", "min"), ("times", "sum")]).select(["a", "b", "n_min", "times_sum"])
    yield from found.rename_columns(["a", "b", "n", "times"]).to_batches()


def _side(name: str, source: DataFrame, *columns: str) -> DataFrame:
    return source.select(F.col("id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))


def _likely(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose points allow enough overlap."""
    def may(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, GROUPS) for k in (3, 5))
            yield batch.select([0, 1]).filter(pa.array(may_be_similar(x, y, batch.column(2).to_numpy(), batch.column(4).to_numpy())))

    sketches = _taking_part(sketches, pairs.select(F.explode(F.array("a", "b")).alias("id")))
    points = pairs.join(_side("a", sketches, "n", "counts"), "a").join(_side("b", sketches, "n", "counts"), "b")
    return points.select("a", "b", "n_a", "counts_a", "n_b", "counts_b").mapInArrow(may, "a bigint, b bigint")


def _taking_part(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without most of those whose id is not among the ``id`` of ``ids``.

    Marks the slots of the wanted ids in a bitmap of fixed size, so that few other texts or points
    are shuffled.  A slot may stand for several ids: the more are wanted,
    the more other documents stay, but never does a wanted one go.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(SLOTS))
    marked_words = ids.select(slot.alias("s")).groupBy(F.shiftright("s", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(s % 64 as int))")).alias("bits")).toArrow()
    marks = np.zeros(SLOTS // 64, np.int64)
    marks[marked_words["at"].to_numpy()] = marked_words["bits"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    @F.pandas_udf("boolean")
    def marked(s: pd.Series) -> pd.Series:
        at = s.to_numpy()
        return pd.Series((shared.value[at >> 6] >> (at & 63)) & 1 == 1)

    return docs.filter("id is not null").filter(marked(slot))


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the stored pairs ``a``, ``b`` whose texts are similar enough."""
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            both = pa.array([t for pair in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()) for t in pair], pa.string())
            sets: list[np.ndarray] = []
            for c in chunks(both):
                h, bounds = shingle_sets(c)
                # A pair may begin in one chunk and end in the next.
                sets = sets[len(sets) - c.first % 2:] + np.split(h, bounds[1:-1])
                for k in range(0, len(sets) - 1, 2):
                    x, y = sets[k], sets[k + 1]
                    keep[(c.first + k) // 2] = enough(len(np.intersect1d(x, y, True)), len(x), len(y))
            yield batch.select([0, 1]).filter(pa.array(keep))

    docs = _taking_part(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")))
    texts = pairs.join(_side("a", docs, "text"), "a").join(_side("b", docs, "text"), "b").select("a", "b", "text_a", "text_b")
    return stored(texts.mapInArrow(similar, "a bigint, b bigint"), "text-links")


def _labelled(pairs: DataFrame, labels: DataFrame, x: str, y: str) -> DataFrame:
    """Pairs ``a``, ``b`` with the labels of ``x`` and ``y`` as ``x`` < ``y``; without those that share one."""
    for column, side in (("_x", x), ("_y", y)):
        near = labels.select(F.col("id").alias(f"{column}id"), F.col("component_id").alias(column))
        pairs = pairs.join(near, F.col(side) == F.col(f"{column}id"), "left").withColumn(column, F.coalesce(column, side))
    return pairs.filter("_x != _y").select("a", "b", F.least("_x", "_y").alias("x"), F.greatest("_x", "_y").alias("y"))


def _missing_links(pairs: DataFrame, united: DataFrame, docs: DataFrame) -> DataFrame:
    """Links among the pairs ``a``, ``b`` that complete the components ``united``.

    In each round, every component tries some of its pairs and grows by those that hold.
    Pairs within a component need no trial any more.  The number of trials
    rises from round to round, so components whose pairs all fail end soon, too.
    """
    open_ = stored(_labelled(pairs, united, "a", "b"), "open-pairs")
    links, picks = united.select(F.col("id").alias("a"), F.col("component_id").alias("b")), PICKS
    while not open_.isEmpty():
        # The smallest pair of each component and slot; partial sums keep large components small.
        slot = F.pmod(F.xxhash64("a", "b"), F.lit(picks))
        sides = open_.select("a", "b", "x", "y", slot.alias("slot"), F.explode(F.array("x", "y")).alias("side"))
        tried = sides.groupBy("side", "slot").agg(F.min(F.struct("a", "b", "x", "y")).alias("p")).select("p.*").distinct()
        tried = stored(tried, "tried-pairs")
        found = stored(tried.join(_verified(tried.select("a", "b"), docs), ["a", "b"]), "found-pairs")
        links = links.unionByName(found.select("a", "b"))
        grown = components(found.select(F.col("x").alias("a"), F.col("y").alias("b")))
        rest = open_.join(tried.select("a", "b"), ["a", "b"], "left_anti")
        open_ = stored(_labelled(rest, grown, "x", "y"), "open-pairs")
        picks *= MORE_PICKS
    return links


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by similar shingle sets.

    Returns ``id_col``, ``n_shingles`` (size of the set) and ``component_id`` (the smallest id reachable by
    links), one row per row of ``docs``.  Texts without words, null ones included, have an
    empty set and link with nothing.  Ids are integers; rows without one are left out of
    the search, and rows that share one should share the text.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(_sketches(docs, frequent_shingles(docs)), "sketches")
    full = sketches.filter("n > 0 and id is not null")
    classes = stored(full.groupBy("n", "h1", "h2").agg(F.min("id").alias("first")), "text-classes")

    met = stored(_meetings(full, classes.select(F.col("first").alias("id"))), "meetings")
    links = _verified(stored(_likely(stored(_stars(met), "star-pairs"), full), "text-pairs"), docs)
    united = components(links)
    # A shared passage brings the same documents together once per shingle: all later steps see one such meeting.
    # Should two sets of documents have one token by chance, they meet each other as well, and no pair is lost.
    met = met.groupBy("token", "id").agg(F.count("*").alias("times"), F.min("n").alias("n")).join(united, "id", "left")
    met = stored(met.select("token", "id", "n", "times", F.coalesce("component_id", "id").alias("label")), "labelled-meetings")
    apart = met.groupBy("token").agg(F.min("label").alias("x"), F.max("label").alias("y"), F.count("*").alias("size")).filter("x < y")
    met = stored(met.join(stored(apart.select("token", "size"), "open-tokens"), "token"), "open-meetings")
    # Documents that share too little with all others together need no points.  Similar ones have MIN_PERCENT of their size at least.
    busy = met.groupBy("id").agg(F.sum("times").alias("times"), F.min("n").alias("n")) \
        .filter(F.col("times") * SPARE * 100 > F.col("n") * MIN_PERCENT).select("id")
    busy = stored(busy, "open-texts")
    points = _taking_part(full.select("id", "n", "counts"), busy).join(busy, "id", "left_semi")
    # Dealt out before the points join, which are the wide part.
    met = _in_small_meetings(met.drop("n")).join(points, "id")
    links = _missing_links(_candidates(met), united, docs)

    groups = stored(classes.join(components(links), F.col("first") == F.col("id"), "left").select(
        F.col("n").alias("m"), F.col("h1").alias("g1"), F.col("h2").alias("g2"), F.coalesce("component_id", "first").alias("component_id")), "text-groups")
    same = (F.col("n") == F.col("m")) & (F.col("h1") == F.col("g1")) & (F.col("h2") == F.col("g2"))
    return sketches.select("id", "n", "h1", "h2").join(groups, same, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their group; all columns stay."""
    groups = similar_texts(docs, id_col, text_col)
    others = groups.filter(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_other")).distinct()
    return docs.join(others, docs[id_col] == others["_other"], "left_anti")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents under ``root``."""
    return similar_texts(spark.read.parquet(f"{root}/documents.parquet"))
