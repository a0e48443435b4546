"""Helpers for DataFrames that several operators share."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.session import new_work_path, use_utc

#: A word: a run of characters other than space and the control characters 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return use_utc(spark).read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def staged(rows: DataFrame, name: str) -> DataFrame:
    """Store rows in the shared folder and read them back, so that later steps don't compute them again.

    What is read back is the same each time, also when executors are lost.
    """
    path = new_work_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def without(rows: DataFrame, names: list[str]) -> DataFrame:
    """Drop columns that an operator is about to add, in any letter case."""
    taken = {n.lower() for n in names}
    return rows.select(*[F.col(f"`{c}`") for c in rows.columns if c.lower() not in taken])


def word_count(text: Column | str) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def numbered(rows: DataFrame, by: str, part: str, order: list[str], into: str) -> DataFrame:
    """Number the rows of each ``by`` value from 0 without gaps.

    ``part`` is a stored column that deals the rows of one value over many
    tasks, such as the partition that wrote them: each task numbers its own
    rows and adds the count of all earlier parts. Rows equal in ``order`` are
    numbered in any order.
    """
    earlier = Window.partitionBy(by).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(by, part).count().select(
        by, part, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy(by, part).orderBy(*order)) - 1
    return (rows.withColumn("_own", own).join(before, [by, part])
            .withColumn(into, F.col("_own") + F.col("_before")).drop("_own", "_before"))


def look_up(rows: DataFrame, table: DataFrame, on: str, used: str, spread: str, often: int = 10_000) -> DataFrame:
    """Add the other columns of ``table``, which has one row for each key ``on``; null where there is none.

    ``used`` says how many rows have a key. Keys of more than ``often`` rows
    are sent to every worker, so a very common one doesn't end up in one task;
    there is at most one of them for so many rows. ``spread`` is a column by
    which rows without another match are dealt out.
    """
    values = [c for c in table.columns if c not in (on, used)]
    common = F.broadcast(table.where(F.col(used) > often).select(on, F.struct(*values).alias("_common")))
    others = table.where(F.col(used) <= often).select(F.col(on).alias("_key"), F.struct(*values).alias("_other"))
    open_key = F.when(F.col("_common").isNull() & F.col(on).isNotNull(), F.col(on)).otherwise(
        F.concat(F.lit("-").cast("binary"), F.col(spread).cast("string").cast("binary")))
    found = rows.join(common, on, "left").withColumn("_key", open_key).join(others, "_key", "left")
    value = F.coalesce("_common", "_other")
    return found.select(*rows.columns, *[value[c].alias(c) for c in values])


def record_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 8192) -> Iterator[pa.RecordBatch]:
    """Rows of Python values as Arrow batches of at most ``size`` rows."""
    rows = iter(rows)
    while some := list(itertools.islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)
