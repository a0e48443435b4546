"""Metric points and their delivery to a time-series store.

A point is a row of ``measurement``, ``tags`` (``MAP<STRING,STRING>``),
``fields`` (``MAP<STRING,BIGINT>``) and ``time``. Points are encoded as line
protocol by Spark expressions and delivered by the executors in batches; the
driver never collects them. An empty input sends nothing.
"""

from __future__ import annotations

import urllib.parse
import urllib.request
from dataclasses import dataclass
import uuid
from collections.abc import Iterator
from typing import Callable

import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.functions.lineproto import encode_point, epoch_nanos, epoch_seconds
from transitlake.session import new_work_path
from transitlake.sinks.files import resolve
from transitlake.sinks.tables import materialize

POINT_COLUMNS = ["measurement", "tags", "fields", "float_fields", "time"]


def to_points(df: DataFrame, measurement: str, tags: dict[str, Column | str], fields: list[str],
              time: str = "time", float_fields: list[str] = ()) -> DataFrame:
    """Shape rows into points; ``tags`` maps tag names to columns or constant strings."""
    tag_items = []
    for name, value in tags.items():
        tag_items += [F.lit(name), value if isinstance(value, Column) else F.lit(value)]
    field_items = [x for f in fields for x in (F.lit(f), F.col(f).cast("bigint"))]
    float_items = [x for f in float_fields for x in (F.lit(f), F.col(f).cast("double"))]
    empty_floats = F.create_map().cast("map<string,double>")
    return df.select(
        F.lit(measurement).alias("measurement"),
        F.create_map(*tag_items).alias("tags"),
        (F.create_map(*field_items) if field_items else F.create_map().cast("map<string,bigint>")).alias("fields"),
        (F.create_map(*float_items) if float_items else empty_floats).alias("float_fields"),
        F.col(time).alias("time"),
    )


def encode_points(points: DataFrame, precision: str = "s") -> DataFrame:
    """One ``line`` of line protocol per point, time in seconds (``s``) or nanoseconds (``ns``).

    Points without a time are left out: the store would date them with the time of the write.
    """
    if precision == "s":
        t = epoch_seconds(F.col("time"))
    elif precision == "ns":
        t = epoch_nanos(F.col("time"))
    else:
        raise ValueError("precision must be 's' or 'ns'")
    floats = F.col("float_fields") if "float_fields" in points.columns else None
    return points.where(F.col("time").isNotNull()).select(
        encode_point(F.col("measurement"), F.col("tags"), F.col("fields"), t, floats).alias("line")
    )


RECEIPT_SCHEMA = "partition_id int, batch_no int, lines bigint, bytes bigint"


@dataclass(frozen=True)
class FolderStore:
    """An offline metric store: each delivered batch becomes one file under ``path``.

    File names carry the write, partition and batch number, so a retried task
    rewrites its own files instead of adding copies.
    """

    path: str

    def poster(self, write_id: str, precision: str) -> Callable[[int, int, bytes], None]:
        base = self.path.rstrip("/")

        def post(partition_id: int, batch_no: int, body: bytes) -> None:
            from transitlake.sinks.files import write_file

            write_file(f"{base}/{write_id}-part{partition_id:05d}-batch{batch_no:05d}.lp", body)

        return post


@dataclass(frozen=True)
class HttpStore:
    """A time-series store's HTTP line-protocol write endpoint (``/api/v2/write``).

    A task that fails is retried by Spark and sends its batches again; the
    store keeps one value per series and timestamp, so a resent point
    overwrites itself instead of adding a copy.
    """

    url: str
    org: str
    bucket: str
    token: str
    timeout_s: float = 30.0

    def endpoint(self, precision: str) -> str:
        query = urllib.parse.urlencode({"org": self.org, "bucket": self.bucket, "precision": precision})
        return f"{self.url.rstrip('/')}/api/v2/write?{query}"

    def poster(self, write_id: str, precision: str) -> Callable[[int, int, bytes], None]:
        endpoint, token, timeout = self.endpoint(precision), self.token, self.timeout_s

        def post(partition_id: int, batch_no: int, body: bytes) -> None:
            request = urllib.request.Request(
                endpoint, data=body, method="POST",
                headers={"Authorization": f"Token {token}", "Content-Type": "text/plain; charset=utf-8"},
            )
            with urllib.request.urlopen(request, timeout=timeout) as response:
                if response.status >= 300:
                    raise RuntimeError(f"metric store answered {response.status}")

        return post


def deliver(lines: DataFrame, post: Callable[[int, int, bytes], None], batch_size: int = 5000) -> DataFrame:
    """Lazily send ``line`` rows in batches from each partition; one receipt row per batch.

    Open, send and close happen inside the task; a failed post fails the task,
    which Spark retries. A partition without rows sends nothing.
    """
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        partition_id = TaskContext.get().partitionId()
        pending: list[str] = []
        receipts = []
        batch_no = 0

        def flush():
            nonlocal batch_no, pending
            body = "\n".join(pending).encode("utf-8")
            post(partition_id, batch_no, body)
            receipts.append((partition_id, batch_no, len(pending), len(body)))
            batch_no += 1
            pending = []

        for frame in batches:
            for line in frame["line"]:
                pending.append(line)
                if len(pending) >= batch_size:
                    flush()
        if pending:
            flush()
        yield pd.DataFrame(receipts, columns=["partition_id", "batch_no", "lines", "bytes"])

    return lines.select("line").mapInPandas(send, RECEIPT_SCHEMA)


def write_points(points: DataFrame, store, precision: str = "s", batch_size: int = 5000,
                 write_id: str | None = None) -> DataFrame:
    """Encode and deliver points to ``store``; returns the receipts once every batch is sent.

    A stable ``write_id`` (e.g. a stream's batch id) makes a repeated write
    replace its own batches in stores that name them.
    """
    spark = points.sparkSession
    write_id = write_id or uuid.uuid4().hex[:12]
    if isinstance(store, FolderStore):
        store = FolderStore(resolve(spark, store.path))
    receipts = deliver(encode_points(points, precision), store.poster(write_id, precision), batch_size)
    # Running the delivery as a table write sends every batch exactly once per
    # task attempt and leaves the receipts in the shared folder, not on the driver.
    return materialize(receipts, new_work_path(spark, f"receipts-{write_id}"))
