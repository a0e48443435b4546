"""Quality rules: repetition counts, and bands of compression ratios.

Text that says the same again and again compresses too well; encoded data and
noise hardly at all. What is usual depends on the length, so each length has
limits of its own. The ratio is taken over the whole document and, so that a
long one can't hide it, over chunks of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from transitlake.llm.frames import without
from transitlake.llm.words import Words, chain, find_words, mix, slices

#: From this many bytes on, the ratio of plain to compressed size must lie between these limits.
#: The lower ones are above base64 (1.28 at 1.6 KB, 1.33 at most) and below text in dense scripts (1.4 at 2 KB, 1.48 at 4 KB).
BANDS = [(0, 0.4, 3.0), (256, 1.1, 3.0), (1024, 1.2, 3.2), (1536, 1.33, 3.2), (2048, 1.38, 3.2), (4096, 1.45, 3.6), (32768, 1.45, 4.5)]
CHUNK_BYTES = 16384
#: A document fails if more than this share of its chunks does.
BAD_CHUNKS = 0.5
LEVEL = 3
WINDOW = 8

FIELDS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio", "bad_chunks", "base_failed", "kept"]
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_BLANK = b" \t\n\x0b\x0c\r"


def _per_text(words: Words, flags: np.ndarray) -> np.ndarray:
    """How many bytes of each text are flagged."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[words.bounds])


def repeated_words(words: Words, n: int = WINDOW) -> np.ndarray:
    """For each text, how many of its words lie in runs of ``n`` words that the text has twice or more."""
    runs = chain(words.hashes(), n)
    first = np.flatnonzero(words.text[: len(runs)] == words.text[n - 1 :])
    runs = mix(runs[first] + mix(words.text[first].astype(np.uint64)))
    ordered = np.sort(runs)
    double = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(double):
        return np.zeros(words.n_texts, np.int64)
    first = first[double[np.minimum(np.searchsorted(double, runs), len(double) - 1)] == runs]
    edge = np.zeros(len(words.start) + 1, np.int64)
    edge[first] += 1
    np.subtract.at(edge, first + n, 1)
    return np.bincount(words.text[np.cumsum(edge[:-1]) > 0], minlength=words.n_texts)


def duplicate_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip(_BLANK)]
    return len(lines) - len(set(lines))


def _in_band(size: int, packed: int) -> bool:
    low, high = next((low, high) for least, low, high in reversed(BANDS) if size >= least)
    return low * packed <= size <= high * packed


def compression(text: bytes, packer: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """Ratio of the whole text, share of chunks outside their band, and whether the text is acceptable."""
    if not text:
        return 0.0, 0.0, True
    packed = len(packer.compress(text))
    bad = 0.0
    if len(text) > CHUNK_BYTES:
        cuts = range(0, len(text) - CHUNK_BYTES // 2, CHUNK_BYTES)  # a short rest belongs to the last chunk
        chunks = [text[at : at + CHUNK_BYTES] if at != cuts[-1] else text[at:] for at in cuts]
        bad = sum(not _in_band(len(c), len(packer.compress(c))) for c in chunks) / len(chunks)
    return len(text) / packed, bad, _in_band(len(text), packed) and bad <= BAD_CHUNKS


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """All of ``FIELDS`` for texts from ``slices``."""
    words = find_words(texts)
    n_words, repeats = words.counts(), repeated_words(words)
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.start] = 1
    np.subtract.at(inside, words.end, 1)
    in_word = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    body, at = words.data.tobytes(), words.bounds
    packer = zstandard.ZstdCompressor(level=LEVEL)
    each = [body[at[i] : at[i + 1]] for i in range(words.n_texts)]
    ratio, bad, fine = zip(*(compression(x, packer) for x in each))
    failed = (n_words < 20) | (100 * repeats > 30 * n_words)
    return {
        "n_words": n_words,
        "word_chars": _per_text(words, in_word & ((words.data & 0xC0) != 0x80)),
        "n_symbols": _per_text(words, _SYMBOLS[words.data]),
        "n_dup_lines": np.array([duplicate_lines(x) for x in each], np.int64),
        "n_repeat_words": repeats,
        "ratio": np.array(ratio, float),
        "bad_chunks": np.array(bad, float),
        "base_failed": failed,
        "kept": ~failed & np.array(fine, bool),
    }


def screen(docs: DataFrame) -> DataFrame:
    """Add the counts, ``base_failed`` and ``kept`` to documents with a ``text``; null counts as empty.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier one), n_repeat_words (see
    ``repeated_words``); ratio and bad_chunks (see ``compression``). Under 20
    words, or more than 30% repeated words, fail outright. Columns of these
    names are replaced.
    """
    docs = without(docs, FIELDS)
    place = [c.lower() for c in docs.columns].index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, after, texts in slices(batch.column(place)):
                found = measure(texts)
                rows = batch.slice(first, after - first)
                yield pa.RecordBatch.from_arrays([*rows.columns, *map(pa.array, found.values())], [*rows.schema.names, *found])

    kinds = ["long"] * 5 + ["double"] * 2 + ["boolean"] * 2
    return docs.mapInArrow(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), *map(" ".join, zip(FIELDS, kinds))]))
