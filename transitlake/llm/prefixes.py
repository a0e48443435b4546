"""The tree of conversations that begin alike.

Conversations with the same first turns share a node for them. The tree is
found from its deepest nodes up: conversations that end at a depth join the
nodes that are left from below, and all of them lose their last turn and are
grouped again. Each round adds up what is known of the parts below, so every
node is complete when it is first seen.

Rounds near the root are Spark aggregations, which combine before they
shuffle, so an opening that very many conversations share is no burden. The
few turns far below are peeled within tasks, each for the conversations that
share their beginning.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.frames import look_up, record_batches, staged

#: So many levels are always grouped by Spark, and more if those below hold more turns than tasks can.
LEVELS, DEEP_TURNS = 8, 1_000_000
#: Ids of one node are joined into pieces of so many before they are hashed.
PIECE = 100_000

#: ``keys`` and ``sizes`` have one entry for each turn from the first on: a hash of all turns so far, and the length of the text.
NODE = ("depth int, key binary, parent binary, keys array<binary>, sizes array<long>, conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
_NODE = pa.schema([("depth", pa.int32()), ("key", pa.binary()), ("parent", pa.binary()), ("keys", pa.list_(pa.binary())), ("sizes", pa.list_(pa.int64())),
                   *((c, pa.int64()) for c in ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")), ("ends_sha256", pa.string())])


def conversation_paths(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, keys, sizes) from turns (conv_id, turn, role, text); texts are not shuffled."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    each = turns.select("conv_id", F.struct("turn", role.alias("role"), said.alias("said"), F.length(text).cast("long").alias("size")).alias("t"))
    whole = each.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select("conv_id", F.col("t.said").alias("said"), F.col("t.size").alias("sizes"))
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int32()), ("keys", pa.list_(pa.binary())), ("sizes", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chained = lambda said: list(itertools.accumulate(said, lambda key, turn: hashlib.md5(key + turn).digest()))
        for batch in batches:
            yield from record_batches(((c, len(said), chained(said), sizes) for c, said, sizes in zip(*(x.to_pylist() for x in batch.columns))), schema)

    return whole.mapInArrow(run, "conv_id long, depth int, keys array<binary>, sizes array<long>")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return itertools.chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)


def ended(paths: DataFrame) -> DataFrame:
    """Nodes at which conversations end, with how many, the smallest id and a hash of all ids in order.

    The ids are sorted across tasks, also those of one node. Only the hash of
    their text, which can't be divided, is one task's work for each node.
    """
    piece = pa.schema([("key", pa.binary()), ("first", pa.int64()), ("n", pa.int64()), ("ids", pa.string())])
    end = pa.schema([("key", pa.binary()), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends_sha256", pa.string())])

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[tuple]:
            for key, rows in itertools.groupby(_rows(batches), lambda row: row[0]):
                while ids := [i for _, i in itertools.islice(rows, PIECE)]:
                    yield key, ids[0], len(ids), ",".join(map(str, ids))
        yield from record_batches(pieces(), piece, 64)

    def hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def nodes() -> Iterator[tuple]:
            for key, rows in itertools.groupby(_rows(batches), lambda row: row[0]):
                _, conv, total, ids = next(rows)
                digest = hashlib.sha256(ids.encode())
                for _, _, n, ids in rows:
                    total += n
                    digest.update(("," + ids).encode())
                yield key, conv, total, digest.hexdigest()
        yield from record_batches(nodes(), end)

    key = F.coalesce(F.try_element_at("keys", F.lit(-1)), F.lit(b"")).alias("key")
    ids = paths.select(key, "conv_id").repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    pieces = ids.mapInArrow(join_ids, "key binary, first long, n long, ids string").repartition("key").sortWithinPartitions("key", "first")
    nodes = pieces.mapInArrow(hash_ids, "key binary, conv_id long, n_convs long, ends_sha256 string")
    nothing = [F.lit(0).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
    return nodes.join(paths, "conv_id").select("depth", "keys", "sizes", "conv_id", "n_convs", *nothing, "ends_sha256")


def _peel_level(rows: DataFrame, depth: int) -> DataFrame:
    """The nodes of a depth, from conversations that end there and children without their last turn."""
    nodes = rows.groupBy("keys", "sizes").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")), F.max("ends_sha256").alias("ends_sha256"))
    at = lambda d: F.element_at("keys", d) if d else F.lit(b"")
    own = (F.col("n_convs") - 1) * F.element_at("sizes", depth) if depth else F.lit(0)
    return nodes.select(
        F.lit(depth).alias("depth"), at(depth).alias("key"), (at(depth - 1) if depth else F.lit(None).cast("binary")).alias("parent"), "keys", "sizes", "conv_id", "n_convs",
        "n_children", F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), (F.col("saved_tokens") + own).alias("saved_tokens"), "ends_sha256")


def _stripped(nodes: DataFrame, depth: int) -> DataFrame:
    """What the nodes of a depth add to their parents."""
    return nodes.select(F.slice("keys", 1, depth - 1).alias("keys"), F.slice("sizes", 1, depth - 1).alias("sizes"), "conv_id", "n_convs",
                        F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens", F.lit(None).cast("string").alias("ends_sha256"))


def _peel_deep(rows: DataFrame, top: int) -> DataFrame:
    """All nodes below depth ``top``, peeled within tasks that each hold whole subtrees."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels: dict[int, dict[bytes, list]] = {}

        def join(depth: int, keys: list, sizes: list, conv: int, n: int, children: int, leaves: int, saved: int, ends: str | None) -> None:
            node = levels.setdefault(depth, {}).setdefault(keys[depth - 1], [keys, sizes, conv, 0, 0, 0, 0, None])
            node[2] = min(node[2], conv)
            for i, more in enumerate((n, children, leaves, saved), 3):
                node[i] += more
            node[7] = node[7] or ends

        def nodes() -> Iterator[tuple]:
            for depth in range(max(levels, default=top), top, -1):
                for key, (keys, sizes, conv, n, children, leaves, saved, ends) in levels.pop(depth).items():
                    leaves, saved = leaves or 1, saved + (n - 1) * sizes[depth - 1]
                    path = (keys[:depth], sizes[:depth]) if depth == top + 1 else (None, None)
                    yield depth, key, keys[depth - 2], *path, conv, n, children, leaves, saved, ends
                    if depth > top + 1:
                        join(depth - 1, keys, sizes, conv, n, 1, leaves, saved, None)

        for row in _rows(batches):
            join(*row)
        yield from record_batches(nodes(), _NODE)

    return rows.repartition(F.element_at("keys", top + 1)).mapInArrow(run, NODE)


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in turns (conv_id, turn, role, text).

    Turns are ordered by number, null first, and those of equal number by role;
    a null role or text counts as empty. Equal rows are turns of their own.
    ``conversations`` (conv_id) may add some without turns, which end at the
    root. Gives conv_id (the smallest that begins so), depth (turns),
    parent_conv_id, n_convs, n_children, n_leaves (childless nodes in the
    subtree), saved_tokens (characters that storing the subtree's shared turns
    once saves) and ends_sha256 (hash of the ids, in order, of the
    conversations that end there). No conversations give no rows.
    """
    paths = conversation_paths(turns)
    if conversations is not None:
        bare = conversations.select("conv_id").distinct().join(turns.select("conv_id").distinct(), "conv_id", "left_anti")
        paths = paths.unionByName(bare.select("conv_id", F.lit(0).alias("depth"), F.array().cast("array<binary>").alias("keys"), F.array().cast("array<long>").alias("sizes")))
    ends = staged(ended(staged(paths, "paths")), "ends")
    by_depth = sorted(((r.depth, r["count"]) for r in ends.groupBy("depth").count().collect()), reverse=True)  # as many rows as the longest one has turns, at most
    if not by_depth:
        return _named(ends.sparkSession.createDataFrame([], NODE))
    turns_below = lambda top: sum((depth - top) * n for depth, n in by_depth if depth > top)
    deepest = by_depth[0][0]
    top = next(t for t in range(min(LEVELS, deepest), deepest + 1) if turns_below(t) <= DEEP_TURNS)
    found, below = [], None
    if top < deepest:
        found.append(staged(_peel_deep(ends.where(F.col("depth") > top), top), "deep"))
        below = found[0].where(F.col("depth") == top + 1)
    for depth in range(top, -1, -1):
        rows = ends.where(F.col("depth") == depth).drop("depth")
        if below is not None:
            rows = rows.unionByName(_stripped(below, depth + 1))
        below = staged(_peel_level(rows, depth), f"depth-{depth}")
        found.append(below)
    return _named(functools.reduce(DataFrame.union, found))


def _named(nodes: DataFrame) -> DataFrame:
    """Add the name of each node's parent."""
    parents = nodes.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    rows = nodes.select("key", "parent", "conv_id", F.col("depth").cast("long").alias("depth"), "n_convs", F.col("n_children").alias("children"),
                        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    named = look_up(rows, parents, "parent", "n_children", "key")
    return named.select("conv_id", "depth", "parent_conv_id", "n_convs", F.col("children").alias("n_children"), "n_leaves", "saved_tokens", "ends_sha256")
