"""Aligning the tokens that two tokenizers make of the same texts.

The first tokenizer is a byte-level BPE, the second a sentencepiece model that
puts a space before each text. Where a token of both ends at the same byte,
the tokens since the last such place form a group, and the two tokens that end
there are linked. A pair of token ids counts as often as it is linked in the
whole corpus.

Copies of a text are found by shuffling whole texts. Each distinct text is
tokenised and aligned once; its links then count for all its copies. No token
of either kind crosses a single space between two words, so a text is aligned
word by word, and a task remembers the words it has seen.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from transitlake.llm.frames import look_up, staged
from transitlake.llm.words import slices

#: Words that a task remembers; beyond that it keeps those that came up again.
REMEMBERED = 200_000
#: So many words are learned at once, and texts are handled in slices of about so many bytes, to bound memory.
LEARNED, SLICE_BYTES = 20_000, 1 << 20
#: New words that the first tokenizer gets in one text.
TOGETHER = 64
#: Counts of id pairs go to the workers in blocks of about this many pairs (17 bytes each).
BLOCK_PAIRS = 4_000_000
#: What is known of a text before the counts of all links are.
MEASURES = ["text_key", "copies", "n_a", "n_b", "groups_sha256"]
#: Links that a task counts together before it hands on their sums.
_BATCH = 1 << 21
#: A single space between two words, which no token crosses.
_CUT = re.compile(r"(?<=\S) (?=\S)")


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves; the other bytes take the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class WordAligner:
    """Tokens, groups and links of texts under both tokenizers."""

    def __init__(self, definition: str, model: bytes):
        self.first = Tokenizer.from_str(definition)
        self.first.encode_special_tokens = True  # their strings in a text are ordinary text
        self.second = SentencePieceProcessor(model_proto=model)
        byte_of, vocabulary = byte_values(), self.first.get_vocab()
        first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            first_bytes[i] = bytes(byte_of[c] for c in token if c in byte_of)
        second_bytes = [bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.second.id_to_piece, range(self.second.vocab_size())))]
        self.spelled = [np.array(b, object) for b in (first_bytes, second_bytes)]
        self.lengths = [np.array([len(x) for x in b]) for b in (first_bytes, second_bytes)]
        #: Each id as text, with what may follow it in the list of groups.
        self.written = {end: np.array([f"{i}{end}" for i in range(max(map(len, self.spelled)))], object) for end in ",|;\n"}
        self.n_second = len(second_bytes)
        self.link_type = np.dtype("<u4" if len(first_bytes) * self.n_second <= 1 << 32 else "<u8")
        self.forget()

    def forget(self) -> None:
        """Free the memory of all words seen so far."""
        self.groups: dict[str, str] = {}
        self.links: dict[str, bytes] = {}
        self.sizes: dict[str, int] = {}  # tokens of the first kind * 2^32 + those of the second
        self.odd: set[str] = set()  # words that the tokens don't spell
        self.again: set[str] = set()  # words that later texts had too

    def _make_room(self, new: int) -> None:
        """Drop the words that came up only once, or all if the others leave no room for ``new`` ones."""
        if len(self.again) + new > REMEMBERED:
            self.forget()
            return
        self.groups, self.links, self.sizes = ({word: table[word] for word in self.again} for table in (self.groups, self.links, self.sizes))
        self.odd &= self.again
        self.again = set()

    def _learn(self, words: list[str]) -> None:
        """Align new words, all in one go: they are laid end to end, where tokens of both kinds end together too."""
        spaced = [" " + word for word in words]
        borders, written = np.frombuffer(pa.array(spaced, pa.large_string()).buffers()[1], np.int64, len(words) + 1), "".join(spaced).encode()
        # Some words to a call take less time than one, or than a batch, which starts threads.
        joined = ("".join(spaced[i : i + TOGETHER]) for i in range(0, len(spaced), TOGETHER))
        ids = [[self.first.encode(text, add_special_tokens=False).ids for text in joined], self.second.encode(words, num_threads=1)]
        a, b = (np.fromiter(itertools.chain.from_iterable(tokens), np.int64) for tokens in ids)
        end = np.cumsum(self.lengths[0][a])
        after = np.searchsorted(end, borders[1:], "right")
        if not np.array_equal(end[after - 1], borders[1:]):  # some word isn't spelled by its tokens
            ids[0] = [self.first.encode(text, add_special_tokens=False).ids for text in spaced]
            a = np.fromiter(itertools.chain.from_iterable(ids[0]), np.int64)
            after = np.cumsum(np.fromiter(map(len, ids[0]), np.int64, len(words)))
        counts = [np.diff(after, prepend=0), np.fromiter(map(len, ids[1]), np.int64, len(words))]
        ends = [np.cumsum(length[x]) for length, x in zip(self.lengths, (a, b))]
        odd = set()
        for spelled, x, n, end in zip(self.spelled, (a, b), counts, ends):
            body, cuts = b"".join(spelled[x].tolist()), np.concatenate([[0], end])[np.concatenate([[0], np.cumsum(n)])]
            if body != written or not np.array_equal(cuts, borders):
                cuts = cuts.tolist()
                odd.update(word for word, text, i, j in zip(words, spaced, cuts, cuts[1:]) if body[i:j] != text.encode())
        if odd:
            self.odd |= odd
            for table, nothing in ((self.groups, ""), (self.links, b""), (self.sizes, 0)):
                table.update(dict.fromkeys(odd, nothing))
            words = [word for word in words if word not in odd]
            if words:
                self._learn(words)
            return
        _, last_a, last_b = np.intersect1d(*ends, assume_unique=True, return_indices=True)  # of each group
        after_a, after_b = last_a + 1, last_b + 1
        n_a, n_b = np.diff(after_a, prepend=0), np.diff(after_b, prepend=0)
        text = np.empty(len(a) + len(b), object)
        text[np.arange(len(a)) + np.repeat(after_b - n_b, n_a)] = self.written[","][a]
        text[np.arange(len(b)) + np.repeat(after_a, n_b)] = self.written[","][b]
        text[last_a + after_b - n_b] = self.written["|"][a[last_a]]
        text[last_b + after_a] = self.written[";"][b[last_b]]
        final = np.cumsum(counts[1]) - 1  # the last token of each word
        text[final + np.cumsum(counts[0])] = self.written["\n"][b[final]]
        links = (a[last_a] * self.n_second + b[last_b]).astype(self.link_type).tobytes()
        cuts = (np.concatenate([[0], np.searchsorted(last_b, final, "right")]) * self.link_type.itemsize).tolist()
        self.groups.update(zip(words, "".join(text.tolist()).split("\n")))
        self.links.update((word, links[i:j]) for word, i, j in zip(words, cuts, cuts[1:]))
        self.sizes.update(zip(words, ((counts[0] << 32) + counts[1]).tolist()))

    def align(self, texts: list[str]) -> list[tuple[int, int, bytes, str]]:
        """For each text: tokens of both kinds, its links (ids as first * n_second + second) and its groups as text.

        All zero or empty for a text that the tokens don't spell.
        """
        split = [text.split(" ") for text in texts]
        for i, words in enumerate(split):
            if list(map(str.strip, words)) != words or "" in words:  # more white space than single spaces between words
                split[i] = _CUT.split(texts[i])
        wanted = set().union(*split)
        new = wanted - self.groups.keys()
        self.again |= wanted - new
        if len(self.groups) + len(new) > REMEMBERED:
            self._make_room(len(new))
            new = wanted - self.groups.keys()
        words = iter(new)
        while some := list(itertools.islice(words, LEARNED)):
            self._learn(some)
        out = []
        for text, words in zip(texts, split):
            if not text or (self.odd and not self.odd.isdisjoint(words)):
                out.append((0, 0, b"", ""))
                continue
            size = sum(map(self.sizes.__getitem__, words))
            out.append((size >> 32, size & 0xFFFFFFFF, b"".join(map(self.links.__getitem__, words)), ";".join(map(self.groups.__getitem__, words))))
        return out


@functools.lru_cache(1)
def load(definition: str, model: bytes) -> WordAligner:
    """The aligner, which a worker keeps for its next tasks."""
    return WordAligner(definition, model)


def _summed(links: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct links and their total counts."""
    order = np.argsort(link := np.concatenate(links), kind="stable")
    link, count = link[order], np.concatenate(counts)[order]
    first = np.flatnonzero(np.concatenate([[True], link[1:] != link[:-1]])) if len(link) else np.zeros(0, np.int64)
    return link[first], np.add.reduceat(count, first) if len(first) else count


def _align_distinct(texts: DataFrame, definition: str, model: bytes) -> DataFrame:
    """A row of measures for each text (text, text_key, copies), and rows (pair, n) with counts of linked ids."""
    shared = texts.sparkSession.sparkContext.broadcast((definition, model))
    names = ["text_key", "copies", "n_a", "n_b", "links", "groups_sha256", "pair", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, links, counts = load(*shared.value), [], []

        def pairs() -> pa.RecordBatch:
            pair, n = _summed(links, counts)
            links.clear(), counts.clear()
            return pa.RecordBatch.from_arrays([pa.nulls(len(pair), t) for t in types] + [pa.array(pair.astype(np.int64)), pa.array(n)], names)

        types = [pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
        for batch in batches:
            for first, after, part in slices(batch.column(0), SLICE_BYTES):
                n_a, n_b, linked, groups = zip(*aligner.align(part.to_pylist()))
                hashes = [hashlib.sha256(g.encode()).hexdigest() if a else "" for a, g in zip(n_a, groups)]
                copies = batch.column(2)[first:after]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1)[first:after], copies, *(pa.array(c, t) for c, t in zip((n_a, n_b, linked, hashes), types[2:])),
                     pa.nulls(len(n_a), pa.int64()), pa.nulls(len(n_a), pa.int64())], names)
                link = np.frombuffer(b"".join(linked), aligner.link_type)
                size = np.array([len(x) for x in linked]) // aligner.link_type.itemsize
                link, n = _summed([link], [np.repeat(copies.to_numpy(), size)])
                links.append(link)
                counts.append(n)
                if sum(map(len, links)) > _BATCH:
                    yield pairs()
        if links:
            yield pairs()
        aligner.forget()  # workers outlive their tasks, and later jobs need the memory

    return texts.select("text", "text_key", "copies").mapInArrow(
        run, "text_key binary, copies long, n_a long, n_b long, links binary, groups_sha256 string, pair long, n long")


def _add_up(aligned: DataFrame, counts: pa.Table, link_type: np.dtype) -> DataFrame:
    """The measures of each text, with count_sum and n_best from those of its links that ``counts`` (pair, n, best) has."""
    counts = counts.sort_by("pair")
    table = [np.concatenate([[nothing], counts.column(c).to_numpy()]) for c, nothing in (("pair", -1), ("n", 0), ("best", False))]
    shared = aligned.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = shared.value
        for batch in batches:
            links = batch.column(batch.num_columns - 1).to_pylist()
            ends = np.cumsum([0, *map(len, links)]) // link_type.itemsize
            link, place = np.unique(np.frombuffer(b"".join(links), link_type).astype(np.int64), return_inverse=True)
            at = np.minimum(np.searchsorted(pairs, link), len(pairs) - 1)
            known = pairs[at] == link
            sums = [np.concatenate([[0], np.cumsum(np.where(known, values[at], 0).astype(np.int64)[place])]) for values in (n, best)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(np.diff(ends)), *(pa.array(s[ends[1:]] - s[ends[:-1]]) for s in sums)],
                [*MEASURES, "n_links", "count_sum", "n_best"])

    return aligned.select(*MEASURES, "links").mapInArrow(
        run, "text_key binary, copies long, n_a long, n_b long, groups_sha256 string, n_links long, count_sum long, n_best long")


def align_texts(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Measures of how the tokens of two tokenizers line up in documents (doc_id, text).

    ``definition`` is the JSON text of a byte-level tokenizer, ``model`` a
    sentencepiece model. Gives doc_id, n_a and n_b (tokens), n_groups, n_links,
    n_best (links of the pair that is linked most often among all with its
    second id, ties included), count_sum (how often the links' pairs are linked
    in all documents) and groups_sha256 (of the groups of ids as
    ``a1,a2|b1;a3|b2,b3``). A text that is null or empty, or that the tokens
    don't spell, has zeros and an empty hash. Repeated rows are kept, and count
    each.
    """
    distinct = docs.where("text != ''").groupBy("text").agg(F.count("*").alias("copies")).withColumn("text_key", F.unhex(F.md5("text")))
    stored = staged(_align_distinct(distinct, definition, model), "aligned")
    aligned = stored.where("text_key is not null")
    tokenizers = WordAligner(definition, model)
    pairs = staged(stored.where("pair is not null").groupBy("pair").agg(F.sum("n").alias("n")).withColumn("second", F.col("pair") % tokenizers.n_second), "pairs")
    most = pairs.groupBy("second").agg(F.max("n").alias("most"))  # one row at most for each token of the second kind
    ranked = pairs.join(F.broadcast(most), "second").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    blocks = max(1, -(-pairs.count() // BLOCK_PAIRS))
    in_block = lambda i: ranked.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == i)
    parts = [_add_up(aligned, in_block(i).toArrow(), tokenizers.link_type) for i in range(blocks)]
    measures = functools.reduce(DataFrame.union, parts).groupBy(*MEASURES, "n_links").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    found = look_up(docs.select("doc_id", F.unhex(F.md5("text")).alias("text_key")), measures, "text_key", "copies", "doc_id")
    numbers = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("n_a", "n_b", "n_links", "n_best", "count_sum")}
    found = found.withColumns(numbers | {"groups_sha256": F.coalesce("groups_sha256", F.lit(""))})
    # Every group ends with one token of each kind, and these two are linked.
    return found.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
