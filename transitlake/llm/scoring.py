"""Scoring texts with a language model whose pair counts live in a Bloom filter.

The model predicts each word from the one before it. Counts of word pairs are
rounded down to powers of two, and a pair of level n is put into the filter n
times, once for each level. A count is read back by asking for level 1, 2, 3
and so on until the filter says no. The filter grows with the training texts.
It is stored in blocks, which are sent to every worker; if they are too many
for that, pairs are dealt out by block and each block is read where its pairs
are. Exact counts of frequent words are sent as well, and joined for others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.frames import staged
from transitlake.llm.words import chain, find_words, mix, slices

#: The filter has blocks of this many bits, with 8 bits for each token of the training texts. Up to so many are sent (128 MB).
BLOCK_BITS, MOST_BLOCKS = 1 << 22, 256
BITS_PER_ITEM = 8
HASHES = 4
#: At most this many frequent words are sent to the workers (16 bytes each).
FREQUENT = 1 << 20
#: Pairs seen more often than this, and more often than once in 2^18 tokens, are sent too: at most 2^18 pairs.
OFTEN = 1000
#: How many sightings of a word the prediction from single words is worth against what followed that word.
PRIOR = 2000.0

#: Stands for the end of a text, and before its first word.
END = np.uint64(0x5851F42D4C957F2D)
_BATCH = 1 << 21
#: Blocks are dealt to at most so many tasks.
MOST_PARTS = 1 << 13
_REST = 32  # bits of a pair's hash that don't come from its first word


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words of all texts, each text followed by ``END``, and the tokens of each text."""
    words = find_words(texts, lower=True)
    tokens = np.full(len(words.start) + words.n_texts, END)
    tokens[np.arange(len(words.start)) + words.text] = words.hashes()
    return tokens, words.counts() + 1


def pair_hashes(tokens: np.ndarray) -> np.ndarray:
    """Of each token and the one before it. The first bits are the earlier one's, which finds all pairs of a word."""
    tokens = np.concatenate([[END], tokens])
    return tokens[:-1] & ~np.uint64(2**_REST - 1) | chain(tokens, 2) >> np.uint64(64 - _REST)


def count_hashes(docs: DataFrame, hashes: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """(key, n): how often each of ``hashes(tokens)`` occurs in the ``text`` of documents; a key has several rows, to be added up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def summed() -> pa.RecordBatch:
            key, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], ["key", "n"])

        for batch in batches:
            for _, _, texts in slices(batch.column(0)):
                held.append(hashes(token_hashes(texts)[0]))
                if sum(map(len, held)) > _BATCH:
                    yield summed()
        if held:
            yield summed()

    return docs.select("text").mapInArrow(run, "key long, n long")


@dataclass
class PairFilter:
    """Which (pair, level) were stored; sometimes says yes to one that wasn't, never no to one that was."""

    bits: np.ndarray  # a row of packed bits for each block

    @staticmethod
    def places(pairs: np.ndarray, level: int) -> Iterator[np.ndarray]:
        """The bits in its block that each pair has at a level."""
        one = mix(pairs + np.uint64(level) * END)
        two = mix(one) | np.uint64(1)
        for i in range(HASHES):
            yield ((one + np.uint64(i) * two) >> np.uint64(20)) & np.uint64(BLOCK_BITS - 1)

    def counts(self, pairs: np.ndarray) -> np.ndarray:
        """The stored count of each pair, 0 if there is none."""
        out, left, level = np.zeros(len(pairs)), np.arange(len(pairs)), 1
        blocks = np.mod(pairs.view(np.int64), len(self.bits))
        while len(left) and level < 64:
            some, block, found = pairs[left], blocks[left], np.ones(len(left), bool)
            for place in self.places(some, level):
                found &= (self.bits[block, (place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            left = left[found]
            out[left] = 2.0 ** (level - 1)
            level += 1
        return out


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """(first, next) of each run of equal values."""
    cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return zip([0, *cuts], [*cuts, len(values)]) if len(values) else iter(())


def store_pairs(training: DataFrame, blocks: int, often: int) -> DataFrame:
    """Count all word pairs and store what the model needs of them, by ``kind``.

    block: the ``bits`` of the filter's block ``key``. often: a pair that occurs
    more than ``often`` times, with its rounded count ``n``. followed: the first
    bits of a word and the rounded counts of pairs that it begins, added up for
    each block. The pairs themselves are not stored.
    """

    def block_rows(block: int, keys: list[np.ndarray], counts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        key, place = np.unique(np.concatenate(keys), return_inverse=True)
        n = np.bincount(place, np.concatenate(counts))
        level = np.frexp(n)[1]
        rounded, key, bits = 2.0 ** (level - 1), key.view(np.uint64), np.zeros(BLOCK_BITS, bool)
        for lv in range(1, int(level.max()) + 1):
            for at in PairFilter.places(key[level >= lv], lv):
                bits[at.astype(np.int64)] = True
        first, place = np.unique(key >> np.uint64(_REST), return_inverse=True)
        packed = np.packbits(bits, bitorder="little").tobytes()
        for kind, k, m, b in (("block", np.array([block]), np.zeros(1), [packed]), ("often", key[n > often].view(np.int64), rounded[n > often], None),
                              ("followed", first.view(np.int64), np.bincount(place, rounded), None)):
            yield pa.RecordBatch.from_arrays([pa.array([kind] * len(k), pa.string()), pa.array(k), pa.array(m), pa.array(b or [None] * len(k), pa.binary())], ["kind", "key", "n", "bits"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, keys, counts = -1, [], []
        for batch in batches:
            block, key, n = (batch.column(i).to_numpy() for i in range(3))
            for i, j in runs(block):
                if block[i] != now and keys:
                    yield from block_rows(now, keys, counts)
                    keys, counts = [], []
                now = int(block[i])
                keys.append(key[i:j])
                counts.append(n[i:j])
        if keys:
            yield from block_rows(now, keys, counts)

    dealt = count_hashes(training, pair_hashes).select(F.pmod("key", F.lit(blocks)).alias("block"), "key", "n")
    return staged(dealt.repartition(min(blocks, MOST_PARTS), "block").sortWithinPartitions("block").mapInArrow(run, "kind string, key long, n double, bits binary"), "pairs")


def ask_blocks(asked: DataFrame, pairs: DataFrame, blocks: int) -> DataFrame:
    """Set ``together`` of rows with a ``pair`` to its count in the stored filter, reading one block at a time."""
    names = asked.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, known = -1, None
        for batch in batches:
            block, bits = batch.column(0).to_numpy(), batch.column(1)
            pair = batch.column(batch.schema.get_field_index("pair")).fill_null(0).to_numpy().view(np.uint64)
            together = np.zeros(len(block))
            for i, j in runs(block):
                if block[i] != now:
                    now, known = block[i], None
                if bits[i].is_valid:  # comes before the pairs of its block
                    known = PairFilter(np.frombuffer(bits[i].as_py(), np.uint8)[None])
                if known is not None:
                    together[i:j] = known.counts(pair[i:j])
            columns = [pa.array(together) if name == "together" else batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays(columns, names).filter(bits.is_null())

    stored = pairs.where("kind = 'block'").select(F.col("key").alias("block"), "bits")
    rows = asked.withColumn("block", F.pmod("pair", F.lit(blocks))).unionByName(stored, allowMissingColumns=True).select("block", "bits", *names)
    return rows.repartition(min(blocks, MOST_PARTS), "block").sortWithinPartitions("block", F.col("bits").isNull()).mapInArrow(run, asked.schema)


def frequent_words(words: DataFrame) -> pa.Table:
    """The most frequent words by key: all above a count that at most ``FREQUENT`` exceed."""
    step = F.floor(F.log2("n") * 8).cast("int")
    kept, least = 0, 1 << 30
    for s, n in sorted(words.groupBy(step).count().collect(), reverse=True):
        kept += n
        if kept > FREQUENT:
            break
        least = s
    return words.where(step >= least).toArrow().sort_by("key")


@dataclass
class Tables:
    """What every worker gets."""

    keys: np.ndarray
    counts: np.ndarray
    followed: np.ndarray
    often: np.ndarray  # common pairs, in order, with their rounded counts
    often_counts: np.ndarray
    pairs: PairFilter | None
    scale: float  # the denominator of a single word's probability
    prior: float
    complete: bool  # whether the frequent words are all that there are

    def together(self, tokens: np.ndarray, counts: np.ndarray, followed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each token came after the one before it, and whether a stored block has to be asked for that."""
        pair = pair_hashes(tokens)
        at = np.minimum(np.searchsorted(self.often, pair), max(len(self.often) - 1, 0))
        common = self.often[at] == pair if len(self.often) else np.zeros(len(pair), bool)
        out = np.where(common, self.often_counts[at] if len(self.often) else 0, 0.0)
        possible = (counts > 0) | (not self.complete)
        left = ~common & possible[1:] & possible[:-1]
        if self.pairs is None:
            return out, left
        out[left] = self.pairs.counts(pair[left])
        return np.where(counts[:-1] > 0, np.minimum(out, followed), out), np.zeros(len(pair), bool)

    def read(self, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each token: its count (0 if it isn't a frequent word), its probability alone, its part of the score, ``together`` and whether that is still to be asked for.

        The score of a token after another is a fraction. Its numerator belongs
        to the pair, its denominator to the earlier word. Each text has the same
        tokens as earlier and as later ones, so the part holds the token's own
        denominator. What has to be looked up is left out.
        """
        signed = np.concatenate([[END], tokens]).view(np.int64)
        at = np.minimum(np.searchsorted(self.keys, signed), len(self.keys) - 1)
        found = self.keys[at] == signed
        counts, followed = np.where(found, self.counts[at], 0), np.where(found, self.followed[at], 0.0)
        together, ask = self.together(tokens, counts, followed[:-1])
        sure = (counts[1:] > 0) | self.complete
        alone = np.where(sure, (counts[1:] + 0.5) / self.scale, 1.0)
        part = np.where(sure, -np.log10(followed[1:] + self.prior), 0.0)
        done = sure & ~ask
        part[done] += np.log10(together[done] + self.prior * alone[done])
        return counts[1:], alone, part, together, ask


def grouped(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of one row for each combination of keys, and how many rows have it."""
    order = np.lexsort(keys)
    new = np.zeros(len(order), bool)
    new[:1] = True
    for k in keys:
        new[1:] |= k[order][1:] != k[order][:-1]
    first = np.flatnonzero(new)
    return order[first], np.diff(np.append(first, len(order)))


def score_texts(docs: DataFrame, training: DataFrame, prior: float = PRIOR) -> DataFrame:
    """Add n_tokens, n_known, train_tokens, base_score and score to documents (doc_id, text); drops the text.

    The model learns from ``training`` (text). Tokens are lower-case words and
    one end for each text; a null text has only the end. n_known counts tokens
    that the training texts have, train_tokens all of theirs. base_score is the
    log10 probability of the tokens by their own frequency, with half a count
    added for each word and for an unknown one, and score that of the model.
    Repeated rows are scored each.
    """
    words = staged(count_hashes(training, lambda tokens: tokens).groupBy("key").agg(F.sum("n").alias("n")), "words")
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    scale, blocks = total + 0.5 * (kinds + 1), max(1, -(-total * BITS_PER_ITEM // BLOCK_BITS))  # a pair has no more levels than sightings
    pairs = store_pairs(training, blocks, max(OFTEN, total >> 18))
    followed = pairs.where("kind = 'followed'").groupBy(F.col("key").alias("first")).agg(F.sum("n").alias("followed"))
    words = staged(words.withColumn("first", F.shiftrightunsigned("key", _REST)).join(followed, "first", "left").select(
        "key", "n", F.coalesce("followed", F.lit(0.0)).alias("followed")), "followed-words")
    frequent = frequent_words(words)
    columns = [frequent.column(c).to_numpy() if len(frequent) else np.zeros(1) for c in ("key", "n", "followed")]
    often = pairs.where("kind = 'often'").select("key", "n").toArrow()
    often_keys = often.column("key").to_numpy().view(np.uint64)
    order, stored, complete = np.argsort(often_keys), None, len(frequent) == kinds
    if blocks <= MOST_BLOCKS:
        stored = PairFilter(np.zeros((blocks, BLOCK_BITS // 8), np.uint8))
        for block, bits in pairs.where("kind = 'block'").select("key", "bits").toLocalIterator():
            stored.bits[block] = np.frombuffer(bits, np.uint8)
    tables = docs.sparkSession.sparkContext.broadcast(
        Tables(*columns, often_keys[order], often.column("n").to_numpy()[order], stored, scale, prior, complete))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, and one for each of its pairs that has to be asked for or ends in a word that is not frequent."""
        row, known = TaskContext.get().partitionId() << 40, tables.value
        for batch in batches:
            for first, after, texts in slices(batch.column(1)):
                tokens, sizes = token_hashes(texts)
                count, alone, part, together, ask = known.read(tokens)
                text, n = np.repeat(np.arange(len(sizes)), sizes), len(sizes)
                sums = [np.bincount(text, w, minlength=n) for w in (count > 0, np.log10(alone), part)]
                no_id, no_value = pa.nulls(n, pa.int64()), pa.nulls(n, pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + n)), batch.column(0)[first:after], pa.array(sizes), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]),
                     no_id, no_id, no_value, no_value], names)
                rare = (count == 0) & (not known.complete)
                left, pair = np.flatnonzero(rare | ask), pair_hashes(tokens)
                one, times = grouped(pair[left], text[left])
                one = left[one]
                no_id, no_value = pa.nulls(len(one), pa.int64()), pa.nulls(len(one), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + text[one]), no_id, pa.array(times), no_id, no_value, no_value, pa.array(tokens[one].view(np.int64), mask=~rare[one]),
                     pa.array(pair[one].view(np.int64), mask=~ask[one]), pa.array(alone[one]), pa.array(together[one])], names)
                row += n

    names = ["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "key", "pair", "alone", "together"]
    read = staged(docs.select("doc_id", "text").mapInArrow(
        run, "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, key long, pair long, alone double, together double"), "scores")
    texts, train_tokens = read.where("alone is null"), F.lit(total).cast("long").alias("train_tokens")
    if complete and stored is not None:  # nothing is left to look up
        return texts.select("doc_id", "n_tokens", "n_known", train_tokens, "base_score", "score")
    left = read.where("alone is not null").select("row", "n_tokens", "key", "pair", "alone", "together")
    if stored is None:
        left = left.where("pair is null").union(ask_blocks(left.where("pair is not null"), pairs, blocks))
    numerator = lambda together, alone: F.log10(together + F.lit(prior) * alone)
    chance = (F.coalesce("n", F.lit(0)) + 0.5) / F.lit(scale)
    rare = left.where("key is not null").join(words, "key", "left").select(
        "row", F.when(F.col("n") > 0, F.col("n_tokens")).otherwise(0).alias("seen"), (F.col("n_tokens") * F.log10(chance)).alias("base"),
        (F.col("n_tokens") * (numerator(F.when(F.col("n") > 0, F.col("together")).otherwise(0.0), chance) - F.log10(F.coalesce("followed", F.lit(0.0)) + prior))).alias("part"))
    known = left.where("key is null").select(
        "row", F.lit(0).cast("long").alias("seen"), F.lit(0.0).alias("base"), (F.col("n_tokens") * numerator(F.col("together"), F.col("alone"))).alias("part"))
    more = rare.union(known).groupBy("row").agg(*(F.sum(c).alias(c) for c in ("seen", "base", "part")))
    plus = lambda c, d: (F.col(c) + F.coalesce(d, F.lit(0))).alias(c)
    return texts.join(more, "row", "left").select(
        "doc_id", "n_tokens", plus("n_known", "seen"), train_tokens, plus("base_score", "base"), plus("score", "part"))
