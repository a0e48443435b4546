"""Landing snapshots in the raw zone, one file per snapshot.

A snapshot lands at ``<base>/source=<source>/dt=<dt>/hr=<hr>/<source>_<stamp>.json``
with its payload's UTF-8 bytes as the whole content. Spark's file writers
choose their own file names, so the executors write these files themselves
through Arrow's file system layer (local disks, HDFS, object stores), each
task for the snapshots of its own partition. Writing is idempotent: landing a
snapshot again replaces its file, and other files of the hour are untouched.
Payloads travel to the writer as binary, so their bytes are never re-encoded.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.times import hour_keys
from transitlake.sinks.files import resolve, write_file

LANDED_SCHEMA = (
    "snapshot_id bigint, source string, dt string, hr string, stamp string, path string, payload_bytes bigint"
)
LANDED_COLUMNS = ["snapshot_id", "source", "dt", "hr", "stamp", "path", "payload_bytes"]


def snapshot_locations(snapshots: DataFrame, base: str) -> DataFrame:
    """Hour keys, file stamp and target path of each snapshot (``ingest_ts`` in UTC)."""
    keys = hour_keys(F.col("ingest_ts"))
    stamp = F.date_format(F.col("ingest_ts"), "yyyyMMdd'T'HHmmss'Z'")
    return snapshots.withColumns({**keys, "stamp": stamp}).withColumn(
        "path",
        F.concat(
            F.lit(base.rstrip("/")), F.lit("/source="), F.col("source"), F.lit("/dt="), F.col("dt"),
            F.lit("/hr="), F.col("hr"), F.lit("/"), F.col("source"), F.lit("_"), F.col("stamp"), F.lit(".json"),
        ),
    )


def _land_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sizes = []
        for path, data in zip(batch["path"], batch["payload_bin"]):
            content = bytes(data)
            write_file(path, content)
            sizes.append(len(content))
        out = batch[["snapshot_id", "source", "dt", "hr", "stamp", "path"]].copy()
        out["payload_bytes"] = pd.Series(sizes, dtype="int64")
        yield out


def land_files(snapshots: DataFrame, base: str) -> DataFrame:
    """Lazily write one file per snapshot row with a payload; yields a row per file written.

    Copies of a snapshot write the same bytes to the same path, so they need
    no shuffle before landing; callers remove duplicate result rows.
    """
    located = snapshot_locations(snapshots.where(F.col("payload").isNotNull()), resolve(snapshots.sparkSession, base))
    return located.select(
        "snapshot_id", "source", "dt", "hr", "stamp", "path",
        F.col("payload").cast("binary").alias("payload_bin"),
    ).mapInPandas(_land_batches, LANDED_SCHEMA)
