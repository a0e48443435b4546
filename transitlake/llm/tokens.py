"""Tokenising whole documents with a vocabulary whose tokens never span white space.

Such a tokenizer gives a text the ids of its words, one after the other. Words
recur, so each task keeps the ids of the words it has seen and asks the
tokenizer only for new ones.
"""

from __future__ import annotations

import functools
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from transitlake.llm.words import slices

#: Words that a task remembers; beyond that it starts anew.
REMEMBERED = 800_000
_PUNCTUATION = string.punctuation.replace("'", "")  # an apostrophe may start a token like 's
_LAST_SIMPLE = "ɏ"  # letters up to here have one form, and one lower-case form


class WordTokenizer:
    """Token ids, as little-endian unsigned 32-bit numbers, for the JSON definition of a tokenizer with word ends."""

    def __init__(self, definition: str, word_end: str = "</w>"):
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(word_end)]] = True
        self.chunks: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {"": b""}

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _learn_words(self, words: list[str]) -> None:
        """Words of letters only, many to a call: the tokens with a word end say where each stops."""
        for at in range(0, len(words), 256):
            some = words[at : at + 256]
            ids = self._encode(" ".join(some))
            stops = np.flatnonzero(self.ends[ids]) + 1
            if len(stops) != len(some):
                self.words.update((w, self._encode(w).tobytes()) for w in some)
                continue
            body, start = ids.tobytes(), 0
            for word, stop in zip(some, (stops * 4).tolist()):
                self.words[word] = body[start:stop]
                start = stop

    def _learn(self, chunks: set[str]) -> None:
        """Most new chunks are known words in another case or before other punctuation, which is a token of its own."""
        if len(self.chunks) + len(chunks) > REMEMBERED:
            self.chunks = {}
        if len(self.words) > REMEMBERED:
            self.words = {"": b""}
        left = self._join(chunks)
        words = {chunk.rstrip(_PUNCTUATION).lower() for chunk in left} - self.words.keys()
        self._learn_words([w for w in words if w.isalpha() and (w.isascii() or max(w) <= _LAST_SIMPLE)])
        tails = {chunk[len(chunk.rstrip(_PUNCTUATION)):] for chunk in left} - self.words.keys()
        self.words.update((tail, self._encode(tail).tobytes()) for tail in tails)
        self.chunks.update((chunk, self._encode(chunk).tobytes()) for chunk in self._join(left))

    def _join(self, chunks: Iterable[str]) -> list[str]:
        """Learn chunks whose word and punctuation are both known; give the others."""
        known, left = self.words.get, []
        for chunk in chunks:
            word = chunk.rstrip(_PUNCTUATION)
            ids, tail = known(word.lower()), known(chunk[len(word):])
            if ids is None or tail is None:
                left.append(chunk)
            else:
                self.chunks[chunk] = ids + tail
        return left

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        wanted = set().union(*split)
        new = wanted - self.chunks.keys()
        if new:
            if len(self.chunks) + len(new) > REMEMBERED:  # nothing that these texts need may get lost
                new = wanted
            self._learn(new)
        return [b"".join(map(self.chunks.__getitem__, chunks)) for chunks in split]

    def forget(self) -> None:
        """Free the memory of all words seen so far."""
        self.chunks, self.words = {}, {"": b""}


@functools.lru_cache(1)
def load(definition: str) -> WordTokenizer:
    """The tokenizer, which a worker keeps for its next tasks."""
    return WordTokenizer(definition)


def tokenize(docs: DataFrame, definition: str, end_id: int, longest: int) -> DataFrame:
    """The tokens of documents (doc_id, text), cut into pieces of at most ``longest``.

    ``definition`` is the tokenizer's JSON text. Each document ends with
    ``end_id``; a null or empty one is only that. Gives doc_id, piece (from 0),
    start (the document's tokens before it), length and ids (little-endian
    unsigned 32-bit numbers).
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], "<u4").tobytes()
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(shared.value)
        for batch in batches:
            for first, after, texts in slices(batch.column(1)):
                rows = []
                for doc, ids in zip(batch.column(0)[first:after].to_pylist(), tokenizer.encode(texts.to_pylist())):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * longest)):
                        part = ids[at : at + 4 * longest]
                        rows.append((doc, piece, at // 4, len(part) // 4, part))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
        tokenizer.forget()  # workers outlive their tasks, and later jobs need the memory

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")
