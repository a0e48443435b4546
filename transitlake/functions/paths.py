"""Keys that the raw-zone layout encodes in file paths.

The raw zone stores a snapshot at ``.../source=S/dt=yyyy-MM-dd/hr=HH/S_yyyyMMddTHHmmssZ.json``.
Some writers used a one-digit hour (``hr=7``); both widths name the same hour,
and every key produced here writes the hour with two digits.

Each key is one ``regexp_extract`` whose pattern starts with a literal
(``/dt=``), which the regex engine scans for quickly; a missing or malformed
segment extracts the empty string, mapped to NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Directory segments of the layout: the value must fill the whole segment.
SOURCE_SEGMENT = r"/source=([^/]+)(?:/|$)"
DATE_SEGMENT = r"/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|$)"
HOUR_SEGMENT = r"/hr=([0-9]{1,2})(?:/|$)"

# A snapshot file: source, date and hour directories, then <source>_<stamp>.json,
# where the file name repeats the source directory.
SNAPSHOT_FILE = (
    r"/source=([^/]+)/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/hr=([0-9]{1,2})/"
    r"([^/]+)_([0-9]{8}T[0-9]{6}Z)\.json$"
)


def _extract(path: Column, pattern: str, group: int = 1) -> Column:
    return F.nullif(F.regexp_extract(path, pattern, group), F.lit(""))


def normalize_hour(hr: Column, pad: bool = True) -> Column:
    """``7`` and ``07`` -> ``07`` (or ``7`` with ``pad=False``); anything else -> NULL."""
    digits = F.when(hr.rlike(r"^[0-9]{1,2}$"), hr)
    if pad:
        return F.lpad(digits, 2, "0")
    return digits.cast("int").cast("string")


def path_source(path: Column) -> Column:
    return _extract(path, SOURCE_SEGMENT)


def path_date(path: Column) -> Column:
    """The ``dt=yyyy-MM-dd`` segment, or NULL."""
    return _extract(path, DATE_SEGMENT)


def path_hour(path: Column) -> Column:
    """The ``hr=`` segment (one or two digits) as two digits, or NULL."""
    return F.lpad(_extract(path, HOUR_SEGMENT), 2, "0")


def is_snapshot_file(path: Column) -> Column:
    """True for ``source=S/dt=D/hr=H/S_<stamp>.json``; partial copies and markers are not."""
    source = F.regexp_extract(path, SNAPSHOT_FILE, 1)
    return (source != "") & (source == F.regexp_extract(path, SNAPSHOT_FILE, 4))


def snapshot_file_parts(path: Column) -> dict[str, Column]:
    """Source, dt, two-digit hr and stamp of a snapshot file path."""
    return {
        "source": F.regexp_extract(path, SNAPSHOT_FILE, 1),
        "dt": F.regexp_extract(path, SNAPSHOT_FILE, 2),
        "hr": F.lpad(F.regexp_extract(path, SNAPSHOT_FILE, 3), 2, "0"),
        "stamp": F.regexp_extract(path, SNAPSHOT_FILE, 5),
    }


def layout_file_pattern(name_glob: str = "{source}_*.json") -> str:
    """A regex for ``.../source=S/dt=D/hr=H/<name>`` where ``<name>`` matches ``name_glob``.

    In the glob, ``*`` and ``?`` match within one path segment and ``{source}``
    stands for the value of the ``source=`` directory. Groups: 1 source, 2 dt,
    3 hr.
    """
    name = ""
    rest = name_glob
    while rest:
        if rest.startswith("{source}"):
            name += r"\1"
            rest = rest[len("{source}"):]
            continue
        char, rest = rest[0], rest[1:]
        name += "[^/]*" if char == "*" else "[^/]" if char == "?" else re.escape(char)
    return r"/source=([^/]+)/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/hr=([0-9]{1,2})/" + name + "$"
