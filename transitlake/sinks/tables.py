"""Partitioned Parquet tables: replacing partitions, and merging batches into them.

``staged_merge`` is how incremental jobs keep a stored table current without a
table format that supports MERGE. For one batch it

1. reads only the stored partitions the batch touches (a broadcast semi-join
   on the partition keys, which Spark turns into partition pruning),
2. combines them with the batch (``merge``) and writes the result to a
   staging folder for that batch id,
3. replaces just those partitions of the table from the staging folder
   (dynamic partition overwrite), and
4. records the batch as committed with a marker file in a ledger folder.

A batch that is run again after a failure is either skipped (committed) or
re-copied from its staged result (staged), so it is never counted twice.
"""

from __future__ import annotations

from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.sinks.files import file_exists, remove_tree, resolve, write_file

Merge = Callable[[DataFrame | None, DataFrame], DataFrame]


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Read a Parquet table, or None when nothing is stored there yet.

    Pass the ``schema`` of partitioned tables so that partition values such as
    ``hr=07`` stay strings instead of being inferred as numbers.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def write_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def replace_hours(rows: DataFrame, table: str, schema: str, chosen: Callable[[Column, Column], Column]) -> None:
    """Make ``rows`` all that the table at ``table`` has for the hours that ``chosen(dt, hr)`` is true for.

    Spark replaces only partitions that it has rows for. A stored hour that has
    none any more gets one row with nothing but its keys; ``read_hours`` leaves
    it out. ``rows`` must not be computed from the table itself.
    """
    spark = rows.sparkSession
    stored = read_if_exists(spark, table, schema)
    if stored is not None:
        hours = lambda df: {(r.dt, r.hr) for r in df.where(chosen(F.col("dt"), F.col("hr"))).select("dt", "hr").distinct().collect()}
        emptied = hours(stored) - hours(rows)  # no more than the range has hours
        if emptied:
            rows = rows.unionByName(spark.createDataFrame(sorted(emptied), "dt string, hr string"), allowMissingColumns=True)
    write_partitions(rows, table, ["dt", "hr"])


def read_hours(spark: SparkSession, table: str, schema: str, required: str) -> DataFrame:
    """A table kept with ``replace_hours``, without the rows that mark emptied hours; ``required`` is never null in others."""
    stored = read_if_exists(spark, table, schema)
    return (spark.createDataFrame([], schema) if stored is None else stored).where(F.col(required).isNotNull())


def materialize(df: DataFrame, path: str, rows_per_file: int | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: cuts the lineage and runs the plan once.

    ``rows_per_file`` limits the rows of each file, for rows with large values.
    """
    writer = df.write.mode("overwrite")
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def _committed_marker(table: str, batch_id: int) -> str:
    return f"{table}.ledger/batch_id={int(batch_id)}.committed"


def _partition_key(partition_cols: list[str]) -> Column:
    """The partition values as one string; NULL differs from every value."""
    return F.concat_ws("\x1f", *[F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in partition_cols])


def _touched_rows(existing: DataFrame, updates: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Stored rows in the partitions ``updates`` touches.

    The touched values (hours or days, not data) become one flat list filter
    over the partition columns, which prunes the scan however many there are.
    """
    key = _partition_key(partition_cols)
    return existing.where(key.isin([row[0] for row in updates.select(key).distinct().collect()]))


def staged_merge(spark: SparkSession, updates: DataFrame, table: str, partition_cols: list[str],
                 merge: Merge, batch_id: int) -> None:
    """Merge one batch into the partitioned table at ``table`` (see module docs).

    Progress markers: the staging folder's ``_SUCCESS`` (written by Spark's
    commit) means the merged rows are staged; a small marker file in
    ``<table>.ledger`` means the batch is committed. A staging folder written
    by this call is removed once the batch is committed; one left by an
    earlier, interrupted run is used and kept.
    """
    table = resolve(spark, table)
    committed = _committed_marker(table, batch_id)
    if file_exists(committed):
        return
    staging = f"{table}.staging/batch_id={int(batch_id)}"
    staged_here = not file_exists(f"{staging}/_SUCCESS")
    if staged_here:
        existing = read_if_exists(spark, table, updates.schema)
        touched = None if existing is None else _touched_rows(existing, updates, partition_cols)
        merge(touched, updates).write.mode("overwrite").parquet(staging)
    write_partitions(spark.read.schema(updates.schema).parquet(staging), table, partition_cols)
    write_file(committed, b"")
    if staged_here:
        remove_tree(staging)


def replace_by_key(keys: list[str]) -> Merge:
    """Rows of the batch replace stored rows with the same key."""

    def merge(existing: DataFrame | None, updates: DataFrame) -> DataFrame:
        latest = updates.dropDuplicates(keys)
        if existing is None:
            return latest
        return existing.join(latest.select(*keys), keys, "left_anti").unionByName(latest)

    return merge


def add_by_key(keys: list[str], values: list[str]) -> Merge:
    """Counts of the batch are added to stored counts with the same key."""

    def merge(existing: DataFrame | None, updates: DataFrame) -> DataFrame:
        rows = updates if existing is None else existing.unionByName(updates)
        return rows.groupBy(*keys).agg(*[F.sum(v).cast("bigint").alias(v) for v in values])

    return merge


def keep_first_by_key(keys: list[str], order: list[str], fields: list[str], count_col: str) -> Merge:
    """Keep the earliest row per key by ``order`` and add up ``count_col``."""

    def merge(existing: DataFrame | None, updates: DataFrame) -> DataFrame:
        rows = updates if existing is None else existing.unionByName(updates)
        first = F.min(F.struct(*order, *fields)).alias("_first")
        return rows.groupBy(*keys).agg(first, F.sum(count_col).cast("bigint").alias(count_col)).select(
            *keys, *[F.col(f"_first.{c}").alias(c) for c in order + fields], count_col
        )

    return merge
