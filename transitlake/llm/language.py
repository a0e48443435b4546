"""Language identification by rank-order profiles.

A language's profile lists its most frequent n-grams of 1 to 3 bytes, most
frequent first. A document gets such a list of its own, and each language a
distance: how far out of place the document's n-grams stand in the profile,
summed, with the full length of the profile for those that are missing there.
The nearest language wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.frames import without
from transitlake.llm.words import slices

#: N-grams in a profile, and of a document that are compared.
PROFILE = 400
#: Profiles are learned from about this many documents of each language.
DOCS_PER_LANGUAGE = 3000
UNKNOWN = "und"

# Bytes other than letters stand for the end of a word.
_FOLD = np.full(256, 32, np.uint8)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def gram_counts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, n-gram, count) for each n-gram of each text, texts in order.

    An n-gram's number holds its length and its bytes. Those that start with the
    end of a word are left out, but for pairs and triples with the letters after it.
    """
    data = _FOLD[data].astype(np.uint64)
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds)) << np.uint64(26)
    keys = []
    for n in (1, 2, 3):
        size = max(len(data) - n + 1, 0)
        gram = np.full(size, n, np.uint64)
        for k in range(n):
            gram = gram << np.uint64(8) | data[k : k + size]
        inside = text[:size] == text[n - 1 :][:size]
        inside &= data[:size] != 32 if n == 1 else data[1 : size + 1] != 32
        keys.append((text[:size] | gram)[inside])
    ordered = np.sort(np.concatenate(keys))
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, np.int64)
    found = ordered[first]
    return (found >> np.uint64(26)).astype(np.int64), found & np.uint64((1 << 26) - 1), np.diff(np.append(first, len(ordered)))


def ranked(text: np.ndarray, gram: np.ndarray, count: np.ndarray, longest: int = PROFILE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, n-gram, rank from 0) of each text's ``longest`` most frequent n-grams; equal counts by the n-gram's number."""
    bits = int(count.max(initial=1)).bit_length()  # a slice of many texts has no long ones, so text and count fit into 38 bits
    place = ((1 << bits) - 1 - count).astype(np.uint64)
    key = np.sort(text.astype(np.uint64) << np.uint64(bits + 26) | place << np.uint64(26) | gram)
    text = (key >> np.uint64(bits + 26)).astype(np.int64)
    rank = np.arange(len(key)) - np.searchsorted(text, text)
    kept = rank < longest
    return text[kept], (key & np.uint64((1 << 26) - 1))[kept], rank[kept]


@dataclass
class Profiles:
    """For each language, its n-grams in order of their number, with their ranks."""

    languages: list[str]
    grams: list[np.ndarray]
    ranks: list[np.ndarray]

    def nearest(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text, the number of the nearest language (-1 without n-grams) and a score.

        The score is 1 if all n-grams stand in their places, and 0 if none is in the profile.
        """
        texts = len(bounds) - 1
        text, gram, rank = ranked(*gram_counts(data, bounds))
        size = np.bincount(text, minlength=texts)
        if not self.languages or not len(text):
            return np.full(texts, -1), np.zeros(texts)
        far = []
        for grams, ranks in zip(self.grams, self.ranks):
            at = np.minimum(np.searchsorted(grams, gram), len(grams) - 1)
            apart = np.where(grams[at] == gram, np.minimum(np.abs(ranks[at] - rank), PROFILE), PROFILE)
            far.append(np.bincount(text, apart, minlength=texts))
        best = np.argmin(far, axis=0)
        score = 1 - np.min(far, axis=0) / np.maximum(size * PROFILE, 1)
        return np.where(size > 0, best, -1), np.where(size > 0, score, 0.0)


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    return (np.frombuffer(body, np.uint8)[bounds[0] : bounds[-1]] if body is not None else np.zeros(0, np.uint8)), bounds - bounds[0]


def learn(labelled: DataFrame) -> Profiles:
    """Profiles from documents (doc_id, text, lang); those without a language or text don't count.

    Uses about ``DOCS_PER_LANGUAGE`` documents of each language, chosen by a
    hash of their id, or all if there are fewer. The longest documents count no
    more than others: each adds the share that an n-gram has in it.
    """
    labelled = labelled.where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").count().collect()  # a row for each language
    share = F.lit(0.0)
    for lang, count in sizes:
        share = F.when(F.col("lang") == lang, DOCS_PER_LANGUAGE / count).otherwise(share)
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, after, texts in slices(batch.column(1)):
                text, gram, number = gram_counts(*_bytes(texts))
                lang, names = (x := batch.column(0)[first:after].dictionary_encode()).indices.to_numpy(), x.dictionary
                number = number / np.bincount(text, number, minlength=after - first)[text]
                key, place = np.unique(lang[text].astype(np.int64) << 26 | gram.astype(np.int64), return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(key >> 26)), pa.array(key & ((1 << 26) - 1)), pa.array(np.bincount(place, number, minlength=len(key)))],
                    ["lang", "gram", "weight"])

    counts = chosen.mapInArrow(count, "lang string, gram long, weight double").groupBy("lang", "gram").agg(F.round(F.sum("weight"), 6).alias("weight"))
    order = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("weight"), "gram"))
    top = counts.withColumn("rank", order - 1).where(F.col("rank") < PROFILE).orderBy("lang", "gram").toPandas()
    groups = list(top.groupby("lang"))
    return Profiles([name for name, _ in groups], [g["gram"].to_numpy(np.uint64) for _, g in groups], [g["rank"].to_numpy(np.int64) for _, g in groups])


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to documents with a ``text``.

    Texts that are null or have no letter get ``und`` and 0. Columns of these
    names are replaced.
    """
    docs = without(docs, ["lang_pred", "score"])
    place = [c.lower() for c in docs.columns].index("text")
    names = np.array([*profiles.languages, UNKNOWN], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, after, texts in slices(batch.column(place)):
                data, bounds = _bytes(texts)
                best, score = profiles.nearest(data, bounds)
                latin = np.diff(np.concatenate([[0], np.cumsum((_FOLD[data] > 96) & (data < 128))])[bounds])
                for i in np.flatnonzero(latin == 0):
                    if not any(map(str.isalpha, texts[i].as_py())):
                        best[i], score[i] = -1, 0.0
                rows = batch.slice(first, after - first)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(names[best], pa.string()), pa.array(score)], [*rows.schema.names, "lang_pred", "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, fields + ", lang_pred string, score double")
