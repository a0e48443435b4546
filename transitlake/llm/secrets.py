"""Secret scans: pattern matches, and encoded keys and tokens that hold up when decoded.

Long runs of base64 or hex are common and mostly harmless. They are reported
only if their structure confirms a secret: a private key in DER whose nested
lengths all fit, an OpenSSH key with its header, or a signed token whose
header names an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import bisect
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.llm.frames import without
from transitlake.llm.words import find_words, slices

#: Kind, pattern, the group that must be long enough, its least length.
PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),  # whole runs, as a search from the left finds them
]
BASE_KINDS = [p[0] for p in PATTERNS]
#: What decoding confirms: an armoured private key, a bare encoded one, a signed token.
KINDS = [*BASE_KINDS, "armour", "key", "jwt"]

# The dashes after a label may start the next line.
_OPENING, _CLOSING = (re.compile(rf"-----{word} ([A-Z0-9 ]*PRIVATE KEY)(?=-----)") for word in ("BEGIN", "END"))
_ESCAPED = re.compile(r"\\+(?:u00([0-9a-fA-F]{2})|([nrt]))")
_JOINT = re.compile(r"""["']\s*[+.]?\s*["']""")
_ENCODED = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(e[A-Za-z0-9_-]{9,})\.([A-Za-z0-9_-]{2,})\.([A-Za-z0-9_-]*)")

#: Only texts with one of these, or with a word of this many bytes, can hold a secret.
_HINTS = [b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key"]
_LONG_WORD = 20

_INTEGER, _OCTETS, _SEQUENCE = 0x02, 0x04, 0x30


def decode(run: str) -> bytes:
    """The bytes of a hex or base64 run (either alphabet, padded or not); empty if it is neither."""
    try:
        if re.fullmatch(r"(?:[0-9a-fA-F]{2})+", run):
            return bytes.fromhex(run)
        run = run.rstrip("=").replace("-", "+").replace("_", "/")
        return base64.b64decode(run + "=" * (-len(run) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of each item, or None unless the items' lengths fill the data exactly."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            width = size - 0x80
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at : at + width], "big"), at + width
        if at + size > len(data):
            return None
        items.append((tag, data[at : at + size]))
        at += size
    return items


def is_private_key(data: bytes, armoured: bool = False) -> bool:
    """Whether the bytes are a private key: an OpenSSH one, or DER with a version number first.

    In armour, whose label already says that it is a private key, an encrypted
    one counts too: a description of the cipher and the encrypted bytes.
    """
    if data.startswith(b"openssh-key-v1\0"):
        size = int.from_bytes(data[15:19], "big")
        return len(data) > 19 + size > 19  # the name of the cipher
    outer = der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != _SEQUENCE:
        return False
    items = der_items(outer[0][1]) or []
    kinds = [tag for tag, _ in items]
    if armoured and kinds == [_SEQUENCE, _OCTETS]:
        return der_items(items[0][1]) is not None
    if kinds[:1] != [_INTEGER] or items[0][1] not in (b"\0", b"\1"):
        return False
    return kinds[1:2] == [_OCTETS] or kinds[1:3] == [_SEQUENCE, _OCTETS] or kinds[1:] == [_INTEGER] * (len(kinds) - 1) and len(kinds) >= 6


def is_signed_token(header: str, payload: str) -> bool:
    try:
        head, body = json.loads(decode(header)), json.loads(decode(payload))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(body, dict)


def armoured_bytes(body: str) -> bytes:
    """What the lines between an armour's first and last encode; also as a string literal, with escapes or in pieces."""
    body = _ESCAPED.sub(lambda m: chr(int(m[1], 16)) if m[1] else "\n", body)
    body = _JOINT.sub("", body).replace("\\", "")
    body = re.sub(r"(?m)^[\w-]+:.*$", "", body)
    return decode(re.sub(r"""[\s"']""", "", body))


def armours(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, body) of each armoured private key: from an opening line to the next closing one with its label, without overlaps."""
    closing: dict[str, list[tuple[int, int]]] = {}
    for m in _CLOSING.finditer(text):
        closing.setdefault(m[1], []).append((m.start(), m.end() + 5))
    done = 0
    for m in _OPENING.finditer(text) if closing else ():
        ends = closing.get(m[1], [])
        at = bisect.bisect_left(ends, (m.end() + 5, 0))
        if m.start() >= done and at < len(ends):
            yield m.start(), ends[at][1], text[m.end() + 5 : ends[at][0]]
            done = ends[at][1]


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret in characters, by start, then by the order of ``KINDS``."""
    found = [(m.start(), BASE_KINDS.index(kind), m.end()) for kind, pattern, group, least in PATTERNS
             for m in pattern.finditer(text) if len(m[group]) >= least]
    found += [(start, KINDS.index("armour"), end) for start, end, body in armours(text) if is_private_key(armoured_bytes(body), armoured=True)]
    found += [(m.start(), KINDS.index("key"), m.end()) for m in _ENCODED.finditer(text) if is_private_key(decode(m[0]))]
    found += [(m.start(), KINDS.index("jwt"), m.end()) for m in _TOKEN.finditer(text) if is_signed_token(m[1], m[2])]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def _worth_reading(texts: pa.Array) -> np.ndarray:
    """Which texts of a slice have a hint; finds that without a regular expression."""
    words = find_words(texts, lower=True)
    worth = np.zeros(words.n_texts, bool)
    worth[words.text[words.end - words.start >= _LONG_WORD]] = True
    body = words.data.tobytes()
    for hint in _HINTS:
        at = body.find(hint)
        while at >= 0:
            text = int(np.searchsorted(words.bounds, at, "right")) - 1
            worth[text] = True
            at = body.find(hint, int(words.bounds[text + 1]))
    return worth


def scan(docs: DataFrame) -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end) as in ``find_secrets``, to documents with a ``text``.

    Empty for null and empty texts. A column of this name is replaced.
    """
    docs = without(docs, ["secrets"])
    place = [c.lower() for c in docs.columns].index("text")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, _, texts in slices(batch.column(place)):
                found += [[dict(zip(("kind", "start", "end"), x)) for x in find_secrets(texts[i].as_py())] if worth else []
                          for i, worth in enumerate(_worth_reading(texts))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [*batch.schema.names, "secrets"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, fields + ", secrets array<struct<kind:string,start:int,end:int>>")


def masked(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """The text with each secret replaced; overlapping ones become one mask."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state: Column, secret: Column) -> Column:
        apart = secret["start"] >= state["at"]
        gap = F.substring(text, state["at"] + 1, secret["start"] - state["at"])
        done = F.when(apart, F.concat(state["done"], gap, F.lit(mask))).otherwise(state["done"])
        return F.struct(done.alias("done"), F.greatest(state["at"], secret["end"]).alias("at"))

    rest = lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, step, rest)).otherwise(text)
