"""The prefix tree of conversations, from whole sequences rather than turn by turn.

Identical conversations collapse into one weighted sequence first.  A sequence that another
one continues is no leaf; an anti-join against all proper prefixes finds the leaves.
Only one conversation per sequence, the one of smallest id, then spells out its
prefixes, and each tree node is the weighted sum over these.

A prefix is known by a 128-bit fingerprint: the XOR of one hash per turn that also covers
the turn's position.  Texts are hashed where they are read and never shuffled.

Sums over subtrees need no walk through the tree.  A node belongs to its smallest
conversation, and the nodes that belong to one conversation are the lower end of its path,
so every path only has to know how far up it owns its nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsframe.llm.storage import stored

KEY = ["depth", "k1", "k2"]
# Ids joined to one string before these are hashed in order.
IDS_PER_PIECE = 4096
# A node with over a thousandth of all nodes as children is joined by broadcast; there
# can't be more than a thousand of these.
MAX_BROAD_NODES = 1000


def _paths(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """One row per turn: its depth, the fingerprint up to it and before it, its bytes, those from it on."""
    role, text = F.coalesce(turns[role_col], F.lit("")), F.coalesce(turns[text_col], F.lit(""))
    rows = turns.select(
        turns[conv_col].alias("conv"), turns[turn_col].alias("turn"), role.alias("role"),
        F.xxhash64(F.lit(1), role, text).alias("t1"), F.xxhash64(F.lit(2), role, text).alias("t2"),
        F.octet_length(text).cast("bigint").alias("bytes")).filter(F.isnotnull("conv"))
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "role", "t1", "t2")
    rows = rows.withColumn("depth", F.row_number().over(order).cast("bigint"))
    along = Window.partitionBy("conv").orderBy("depth")
    upto = along.rowsBetween(Window.unboundedPreceding, 0)
    hashes = [F.xxhash64(F.lit(seed), "depth", "t1", "t2") for seed in (3, 4)]
    rows = rows.select("*", *(h.alias(f"h{i}") for i, h in enumerate(hashes, 1)))
    rows = rows.select("conv", "depth", "bytes", "h1", "h2", F.bit_xor("h1").over(upto).alias("k1"), F.bit_xor("h2").over(upto).alias("k2"),
                       F.sum("bytes").over(upto).alias("run"), F.isnull(F.lead("depth").over(along)).alias("last"))
    return rows.select("conv", "depth", "bytes", "run", "k1", "k2", F.col("k1").bitwiseXOR(F.col("h1")).alias("p1"),
                       F.col("k2").bitwiseXOR(F.col("h2")).alias("p2"), "last")


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids, ascending and joined by commas, of the conversations that end at each node.

    The ids are sorted by range and joined piece by piece; what follows each other in one task
    is a few long strings, even if a third of all conversations are the same.
    """
    order = [*KEY, "conv"]
    ordered = stored(ends.repartitionByRange(*order).sortWithinPartitions(*order).select(
        *order, F.monotonically_increasing_id().alias("number")), "ends")
    pieces = ordered.groupBy(*KEY, F.floor(F.col("number") / IDS_PER_PIECE).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if key == node:
                    digest.update(b",")
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = key, sha256()
                digest.update(ids.encode())
            yield _as_batch(done)
        if node:
            yield _as_batch([(*node, digest.hexdigest())])

    return pieces.repartition(*KEY).sortWithinPartitions(*KEY, "piece").select(*KEY, "ids").mapInArrow(
        run, "depth bigint, k1 bigint, k2 bigint, ends_sha256 string")


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    names, kinds = [*KEY, "ends_sha256"], [pa.int64()] * 3 + [pa.string()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kinds[i]) for i in range(4)], names)


def _parents(nodes: DataFrame) -> DataFrame:
    """``node_conv``, ``node_depth`` and the conversation of the parent, for nodes whose parent has another.

    ``nodes`` must be stored.  Parents with very many children are few and go to every task.
    """
    top = nodes.filter("depth > 0").groupBy("conv_id").agg(F.min_by(F.struct("depth", "p1", "p2"), "depth").alias("t"))
    top = top.select(F.col("conv_id").alias("node_conv"), F.col("t.depth").alias("node_depth"),
                     (F.col("t.depth") - 1).alias("depth"), F.col("t.p1").alias("k1"), F.col("t.p2").alias("k2"))
    parents = nodes.filter("n_children > 0").select(*KEY, "n_children", F.col("conv_id").alias("parent"))
    many = nodes.count() / MAX_BROAD_NODES
    broad = F.broadcast(parents.filter(F.col("n_children") > many).select(*KEY, F.col("parent").alias("broad")))
    found = top.join(broad, KEY, "left")
    rest = found.filter(F.isnull("broad")).join(parents.filter(F.col("n_children") <= many), KEY)
    return found.filter(F.isnotnull("broad")).select("node_conv", "node_depth", F.col("broad").alias("parent")).unionByName(
        rest.select("node_conv", "node_depth", "parent"))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
                      turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one on.

    Returns ``conv_id`` (the smallest conversation that starts with it), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens``
    (what a cache of prefixes saves in this subtree: for each node the bytes of its last
    text, once for every conversation but the first) and ``ends_sha256``.

    Turns are ordered by number, null first, then by role; repeated rows are turns of
    their own.  Null roles and texts count as empty, rows without a conversation id are
    left out.  ``conversations`` may list ids in ``conv_col``, so that those without any
    turn count at the root.  No conversation at all gives no row.  Other columns are ignored.
    """
    paths = stored(_paths(turns, conv_col, turn_col, role_col, text_col), "paths")
    ends = paths.filter("last").select("conv", *KEY, F.col("run").alias("total"))
    zero = F.lit(0).cast("bigint")
    if conversations is not None:
        ids = conversations.select(F.col(conv_col).alias("conv")).filter(F.isnotnull("conv")).distinct()
        ends = ends.unionByName(ids.join(ends, "conv", "left_anti").select("conv", *(zero.alias(c) for c in (*KEY, "total"))))
    ends = stored(ends, "conversation-ends")

    # Identical conversations as one sequence; those that another continues are no leaves.
    sequences = ends.groupBy(*KEY).agg(F.count(F.lit(1)).alias("weight"), F.min("conv").alias("conv"), F.min("total").alias("total"))
    sequences = stored(sequences, "sequences")
    prefixes = paths.select((F.col("depth") - 1).alias("depth"), F.col("p1").alias("k1"), F.col("p2").alias("k2")).distinct()
    leaves = sequences.join(prefixes, KEY, "left_anti").select("conv", F.lit(1).alias("leaf"))
    sequences = sequences.select("conv", "weight", "total").join(leaves, "conv", "left").withColumn("leaf", F.coalesce("leaf", F.lit(0)))

    # Every sequence spells out its prefixes, the empty one included.
    root = sequences.select("conv", "weight", "leaf", *(zero.alias(c) for c in KEY), *(F.lit(None).cast("bigint").alias(p) for p in ("p1", "p2")),
                            zero.alias("bytes"), F.col("total").alias("rest"))
    spelled = paths.join(sequences, "conv").withColumn("rest", F.col("total") - F.col("run") + F.col("bytes"))
    spelled = stored(root.unionByName(spelled.select(*root.columns)), "prefixes")
    nodes = stored(spelled.groupBy(*KEY).agg(
        F.min("p1").alias("p1"), F.min("p2").alias("p2"), F.min("conv").alias("conv_id"), F.sum("weight").alias("n_convs"),
        F.sum("leaf").alias("n_leaves"), F.sum(F.col("weight") * F.col("rest")).alias("said")), "nodes")

    # Bytes of the distinct nodes below each node: a path adds those that belong to it.
    own = nodes.groupBy(F.col("conv_id").alias("conv")).agg(F.min("depth").alias("top"))
    own = own.join(spelled.select("conv", F.col("depth").alias("top"), F.col("rest").alias("own")), ["conv", "top"])
    once = spelled.join(own, "conv").groupBy(*KEY).agg(
        F.sum(F.when(F.col("depth") >= F.col("top"), F.col("rest")).otherwise(F.col("own"))).alias("once"))
    children = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(once, KEY).join(children, KEY, "left").join(_digests(ends.select("conv", *KEY)), KEY, "left").withColumn(
        "n_children", F.coalesce("n_children", zero)), "tree")

    above = _parents(nodes)
    joined = nodes.join(above, (F.col("conv_id") == F.col("node_conv")) & (F.col("depth") == F.col("node_depth")), "left")
    return joined.select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("parent", "conv_id")).alias("parent_conv_id"),
        "n_convs", "n_children", F.col("n_leaves").cast("bigint").alias("n_leaves"), (F.col("said") - F.col("once")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
