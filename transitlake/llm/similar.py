"""Linking documents whose sets of shingles are nearly equal.

Each document becomes its set of distinct shingles: runs of a few lower-case
words. Sets are ordered alike everywhere, rare shingles first, by approximate counts over all
documents. Two sets can only be similar enough if they share a shingle among
their first few, so documents that do are candidates. Each group of
candidates is joined in a prefix tree (see ``trie``), which decides by the whole
sets. Equal sets are represented by one document throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.components import connected_components
from transitlake.llm.frames import staged
from transitlake.llm.trie import SimilarityTree
from transitlake.llm.words import chain, find_words, mix, slices

#: Shingles are counted together in this many cells, stored in so many chunks.
CELLS, CHUNKS = 1 << 24, 64
#: Up to so many ids of candidates (8 bytes each) are sent to every worker to pick their rows.
MOST_SENT_IDS = 4_000_000
#: A group of candidates with more set elements than this is split into blocks that are joined apart.
BLOCK_ELEMENTS = 1_000_000
#: So many members of a split group are part of every block, to connect what is similar across blocks.
SHARED_MEMBERS = 8


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct runs of ``width`` words; fewer words count as one element."""
    words = find_words(texts, lower=True)
    hashes, n = words.hashes(), words.counts()
    runs = chain(hashes, width)
    ends = np.cumsum(n)
    return [np.unique(runs[b - k : b - width + 1]) if k >= width else mix(chain(hashes[b - k : b], int(k)) + np.uint64(k)) if k else hashes[:0]
            for b, k in zip(ends.tolist(), n.tolist())]


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(CELLS - 1)).astype(np.int64)


def ordered(hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Elements that sort by frequency, rare ones first: a level of 8 bits, then 56 bits of the hash."""
    return np.sort(levels[_cells(hashes)].astype(np.uint64) << np.uint64(56) | hashes >> np.uint64(8))


def prefix_length(size: int, percent: int) -> int:
    """Sets that are similar enough share an element among so many first ones."""
    return size - -(-percent * size // 100) + 1


def more_shared(size: int, percent: int) -> int:
    """So many more first elements are compared, and similar sets share as many more of them."""
    return (100 - percent) * size // 200


def _digests(docs: DataFrame, width: int) -> DataFrame:
    """Per document, the size and a digest of its set; per task, how many elements fell into each cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.uint32)
        for batch in batches:
            for first, after, texts in slices(batch.column(1)):
                sets = shingle_sets(texts, width)
                cell, n = np.unique(_cells(np.concatenate(sets)), return_counts=True)
                counts[cell] += n.astype(np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:after], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                     pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())], names)
        for chunk, part in enumerate(np.split(np.minimum(counts, 65535).astype("<u2"), CHUNKS)):
            yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([chunk], pa.int32()), pa.array([zstandard.compress(part.tobytes(), 1)])], names)  # mostly zeros

    names = ["doc_id", "n_shingles", "digest", "chunk", "counts"]
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, digest binary, chunk int, counts binary")


def _levels(counts: DataFrame) -> np.ndarray:
    """Sum the cells' counts over all tasks, on a scale of 8 steps to a doubling."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, part in zip(*(c.to_pylist() for c in batch.columns)):
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(zstandard.decompress(part), "<u2").astype(np.int64)
        for chunk, total in sums.items():
            level = np.minimum(np.round(8 * np.log2(total + 1.0)), 255).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array([level.tobytes()])], ["chunk", "levels"])

    levels = np.zeros((CHUNKS, CELLS // CHUNKS), np.uint8)
    for chunk, level in counts.repartition(CHUNKS, "chunk").mapInArrow(run, "chunk int, levels binary").collect():
        levels[chunk] = np.frombuffer(level, np.uint8)
    return levels.ravel()


def _sets(docs: DataFrame, width: int, levels) -> DataFrame:
    """(doc_id, size, elements) with each document's ordered set, as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, after, texts in slices(batch.column(1)):
                sets = [ordered(s, levels.value) for s in shingle_sets(texts, width)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:after], pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["doc_id", "size", "elements"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, size long, elements binary")


def _shared_elements(docs: DataFrame, width: int, levels, percent: int) -> DataFrame:
    """(element, doc_id, size, place): the first elements of each ordered set, if another document has them among its first.

    Most elements belong to one document only. They leave after a single
    shuffle, so that everything later deals with few rows.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, after, texts in slices(batch.column(1)):
                sets = [ordered(s, levels.value) for s in shingle_sets(texts, width)]
                n = [prefix_length(len(s), percent) + more_shared(len(s), percent) if len(s) else 0 for s in sets]
                place = np.concatenate([np.zeros(0, np.int64), *map(np.arange, n)])
                size = np.repeat(np.array([len(s) for s in sets], np.int64), n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([np.zeros(0, np.uint64), *(s[:k] for s, k in zip(sets, n))]).view(np.int64)),
                     pa.array(np.repeat(batch.column(0)[first:after].to_numpy(zero_copy_only=False), n)), pa.array(size << 32 | place)], ["element", "doc_id", "at"])

    def keep_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by element and document; the last row of each batch waits for the next."""
        held, matched = [np.zeros(0, np.int64)] * 3, False
        for batch in batches:
            rows = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns)]
            if not len(rows[0]):
                continue
            repeated = (rows[0][1:] == rows[0][:-1]) & (rows[1][1:] == rows[1][:-1])  # from repeated documents
            rows = [c[np.concatenate([[True], ~repeated])] for c in rows]
            same = rows[0][1:] == rows[0][:-1]
            keep = np.concatenate([[matched], same])
            keep[:-1] |= same
            held, matched = [c[-1:] for c in rows], bool(keep[-1])
            keep[-1] = False
            yield pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in rows], ["element", "doc_id", "at"])
        if matched:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in held], ["element", "doc_id", "at"])

    schema = "element long, doc_id long, at long"
    rows = docs.select("doc_id", "text").mapInArrow(spread, schema).repartition("element").sortWithinPartitions("element", "doc_id")
    return rows.mapInArrow(keep_shared, schema).select("element", "doc_id", F.shiftright("at", 32).alias("size"), F.col("at").bitwiseAND(0xFFFFFFFF).alias("place"))


def _with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose doc_id is among ``ids``; unless these are very many, ``rows`` are not shuffled."""
    ids = staged(ids, "ids")
    return rows.join(F.broadcast(ids) if ids.count() <= MOST_SENT_IDS else ids, "doc_id", "left_semi")


def _candidates(docs: DataFrame, chosen: DataFrame, width: int, levels, percent: int) -> DataFrame:
    """(doc_id, component): groups of documents that share one of their first elements and are of like size.

    Sizes of similar sets differ by one class at most, so each document is in
    the groups of its own class and the next. What two sets have before their
    first shared element is in one of them only, and similar sets can have only
    so much of that together. ``slack`` says how much more than half of it a set
    has, so those of a similar pair add up to 0 at most. Members that exceed
    this even with the lowest of their group leave it. Of groups with the same
    members, only the first is kept, which is that of the first shared element.
    """
    shared = staged(_shared_elements(docs, width, levels, percent).join(chosen, "doc_id", "left_semi"), "first")
    own = F.floor(F.log("size") / (1.0001 * math.log(100 / percent))).cast("int")  # a little wider, for rounding
    rows = shared.select("doc_id", "element", "size", "place", F.explode(F.array(own, own + 1)).alias("class"))
    # A document that shares too few elements with others of like size is similar to none. Long ones share a few by chance.
    least_size = F.ceil(percent * F.col("size") / 100)  # of a similar set
    together = F.count("*").over(Window.partitionBy("element", "class"))
    able = (rows.withColumn("n", together).where("n > 1").groupBy("doc_id", "size").agg(F.count_distinct("element").alias("n"))
            .where(F.col("n") > F.floor((100 - percent) * least_size / 200)).select("doc_id"))
    first = F.col("size") - F.ceil(percent * F.col("size") / 100) + 1
    slack = (100 + percent) * F.col("place") - (100 - percent) * F.col("size")
    rows = staged(_with_ids(rows.where(F.col("place") < first), able).select("doc_id", "element", "class", slack.alias("slack")), "able")
    holders = [F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("one"), F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("two")]
    place = F.col("element").bitwiseXOR(F.lit(-(1 << 63))).alias("place")  # elements are ordered as unsigned numbers
    groups = (rows.groupBy("element", "class").agg(*holders, F.min("slack").alias("least")).where("n > 1")
              .groupBy("n", "one", "two").agg(F.min(F.struct(place, "class", "element", "least")).alias("kept")).select("kept.*").where("least <= 0"))
    return (rows.join(groups.drop("place"), ["element", "class"]).where("slack + least <= 0")
            .select("doc_id", F.struct("element", "class").alias("component")))


def _join_blocks(sets: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) within each (component, block, chunk) of ``members`` (doc_id, component, block, chunk, guest, label).

    If there are guests, only they are compared with the others. Members of
    equal label are connected already.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by group, guests last; only one group is held at a time."""
        group, ids, labels, held, guests, found = None, [], [], [], 0, []

        def finish() -> None:
            found.extend((ids[a], ids[b]) for a, b in SimilarityTree(held, percent, labels).links(len(ids) - guests if guests else 0))
            for x in (ids, labels, held):
                x.clear()

        def links() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])
            found.clear()
            return out

        for batch in batches:
            for component, block, chunk, guest, label, doc, elements in zip(*(c.to_pylist() for c in batch.columns)):
                if (component, block, chunk) != group:
                    finish()
                    group, guests = (component, block, chunk), 0
                ids.append(doc)
                labels.append(label)
                held.append(np.frombuffer(elements, np.uint64))
                guests += guest
            yield links()
        finish()
        yield links()

    key = ["component", "block", "chunk"]
    rows = sets.join(members, "doc_id").select(*key, "guest", "label", "doc_id", "elements")
    return rows.repartition(*key).sortWithinPartitions(*key, "guest").mapInArrow(run, "a long, b long")


def _links(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links that connect all similar documents of each group (doc_id, component).

    A large group is joined in blocks, which some shared members connect. Most
    members are then connected with each other, if they are similar at all. Only
    the rest could still have a link into another block. They are cut into
    chunks of a block's size, and each chunk is compared with each block.
    """
    sized = groups.join(sets.select("doc_id", "size"), "doc_id")
    in_blocks = F.ceil(F.sum("size") / BLOCK_ELEMENTS).cast("int")
    blocks = sized.groupBy("component").agg(in_blocks.alias("blocks"))
    members = staged(sized.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")), "members")
    split = members.where("blocks > 1")
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.col(n) - 1)).alias(name)
    shared = split.groupBy("component", "blocks").agg(F.slice(F.sort_array(F.collect_set(F.when(F.col("block") == 0, F.col("doc_id")))), 1, SHARED_MEMBERS).alias("ids"))
    shared = shared.select("component", "blocks", F.explode("ids").alias("doc_id")).select("doc_id", "component", every("blocks", "block"))
    own = members.select("doc_id", "component", "block").union(shared).distinct()
    alone = own.select("*", F.lit(0).alias("chunk"), F.lit(False).alias("guest"), F.col("doc_id").alias("label"))
    links = staged(_join_blocks(sets, alone, percent), "links")
    if split.isEmpty():
        return links
    found = connected_components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("found"))
    labelled = staged(split.join(found, "doc_id", "left").withColumn("label", F.coalesce("found", "doc_id")).drop("found"), "labelled")
    main = labelled.groupBy("component", "label").count().groupBy("component").agg(F.max(F.struct("count", "label"))["label"].alias("main"))
    rest = staged(labelled.join(main, "component").where("label != main"), "rest")
    chunks = rest.groupBy("component").agg(in_blocks.alias("chunks"))
    chunk = F.pmod(F.xxhash64("doc_id", F.lit(1)), "chunks").cast("int").alias("chunk")
    guests = rest.join(chunks, "component").select("doc_id", "component", every("blocks", "block"), chunk, F.lit(True).alias("guest"), "label")
    hosts = labelled.join(chunks, "component").select("doc_id", "component", "block", every("chunks", "chunk"), F.lit(False).alias("guest"), "label")
    return links.union(_join_blocks(sets, hosts.union(guests), percent))


def link_similar(docs: DataFrame, percent: int = 90, width: int = 3) -> DataFrame:
    """(doc_id, n_shingles, component_id) for documents (doc_id, text).

    Documents are linked if 100 * intersection >= percent * union of their sets
    of ``width``-word shingles;
    component_id is the smallest doc_id that links lead to. Null texts and those
    without words have an empty set and no links. Repeated rows are kept, and
    share a component if they have words.
    """
    rows = staged(_digests(docs, width), "digests")
    levels = docs.sparkSession.sparkContext.broadcast(_levels(rows.where("chunk is not null").select("chunk", "counts")))
    digests = rows.where("chunk is null").select("doc_id", "n_shingles", "digest")
    classes = staged(digests.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first")), "classes")
    chosen = classes.select(F.col("first").alias("doc_id"))
    groups = staged(_candidates(docs, chosen, width, levels, percent), "groups")
    sets = staged(_sets(_with_ids(docs, groups.select("doc_id").distinct()), width, levels), "sets")
    linked = connected_components(_links(sets, groups, percent))
    named = classes.join(linked.withColumnRenamed("node", "first"), "first", "left").select("digest", F.coalesce("component", "first").alias("component_id"))
    return digests.join(named, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
