"""Hourly activity: observations, distinct journeys and the busiest lines.

Inputs are journey records with ``dt``, ``hr``, ``line``, ``journey`` and
``modes``. Counts are of observations: one journey seen in thirty snapshots
counts thirty times; ``journeys_count`` columns count distinct ids instead.
All aggregations are partial on the map side, so a hot line or hour is
combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from transitlake.functions.journeys import is_valid_line
from transitlake.operators.modes import UNKNOWN_MODE, explode_modes

HOUR = ["dt", "hr"]


def with_hour_keys_only(records: DataFrame) -> DataFrame:
    """Drop records whose hour keys are missing (paths outside the dt/hr layout)."""
    return records.where(F.col("dt").isNotNull() & F.col("hr").isNotNull())


def valid_lines(records: DataFrame) -> DataFrame:
    return records.where(is_valid_line(F.col("line")))


def line_hourly_events(records: DataFrame) -> DataFrame:
    """Observations per valid line per hour."""
    return valid_lines(records).groupBy(*HOUR, "line").agg(F.count(F.lit(1)).alias("events_count"))


def line_hourly_journeys(records: DataFrame) -> DataFrame:
    """Distinct non-NULL journey ids per valid line per hour (0 when every id is NULL)."""
    return valid_lines(records).groupBy(*HOUR, "line").agg(F.count_distinct("journey").alias("journeys_count"))


def line_hourly_counts(records: DataFrame) -> DataFrame:
    """Observations and distinct journeys per valid line per hour, in one aggregation."""
    return valid_lines(records).groupBy(*HOUR, "line").agg(
        F.count(F.lit(1)).alias("events_count"),
        F.count_distinct("journey").alias("journeys_count"),
    )


def approx_line_hourly_journeys(records: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct journeys per valid line per hour; fixed-size state per group."""
    return valid_lines(records).groupBy(*HOUR, "line").agg(
        F.approx_count_distinct("journey", rsd).cast("bigint").alias("journeys_estimate")
    )


def mode_hourly_events(records: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Mode rows per hour; a two-mode record counts under both, missing modes under UNKNOWN."""
    modes = explode_modes(records.select(*HOUR, "modes"), keep_empty=keep_empty)
    return modes.groupBy(*HOUR, "mode").agg(F.count(F.lit(1)).alias("events_count"))


def mode_hourly_journeys(records: DataFrame) -> DataFrame:
    """The per-mode observation counts under the name ``journeys_count`` (not a distinct count)."""
    return mode_hourly_events(records).withColumnRenamed("events_count", "journeys_count")


def mode_hourly_distinct_journeys(records: DataFrame) -> DataFrame:
    """Distinct non-NULL journey ids among each hour's mode rows."""
    modes = explode_modes(records.select(*HOUR, "journey", "modes"))
    return modes.groupBy(*HOUR, "mode").agg(F.count_distinct("journey").alias("journeys_count"))


def top_per_hour(counts: DataFrame, by: str, n: int = 10, key: str = "line") -> DataFrame:
    """The ``n`` rows of each hour with the highest ``by``; ties go to the smaller ``key``.

    ``row_number`` with a ``<= n`` filter lets Spark insert a per-partition
    group limit before the shuffle, so only the top rows of each hour move.
    """
    order = Window.partitionBy(*HOUR).orderBy(F.col(by).desc(), F.col(key).asc())
    return (
        counts.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= n)
        .drop("_rank")
    )


def journey_sightings(records: DataFrame) -> DataFrame:
    """Per hour and journey: distinct snapshots that saw it and total observations."""
    return (
        records.where(F.col("journey").isNotNull())
        .groupBy(*HOUR, "journey")
        .agg(
            F.count_distinct("snapshot_id").alias("snapshots_count"),
            F.count(F.lit(1)).alias("observations"),
        )
    )


def sample_by_journey(records: DataFrame, fraction: float, seed: str = "") -> DataFrame:
    """A repeatable sample that keeps or drops each journey as a whole.

    The decision is a hash of the journey id (and an optional seed), so every
    observation of a sampled journey is kept, in every run and on every
    executor. Records without a journey id are hashed on their empty id.
    """
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must be in (0, 1]")
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.coalesce(F.col("journey"), F.lit(""))), F.lit(1_000_000))
    return records.where(bucket < F.lit(int(round(fraction * 1_000_000))))


def sampled_line_counts(records: DataFrame, fraction: float = 0.1, seed: str = "") -> DataFrame:
    """Per-line hourly counts on a journey sample, with the scaled-up estimate of the full count."""
    counts = line_hourly_counts(sample_by_journey(records, fraction, seed))
    return counts.select(
        *HOUR, "line",
        F.col("events_count").alias("sampled_events"),
        F.col("journeys_count").alias("sampled_journeys"),
        F.lit(fraction).alias("fraction"),
        (F.col("events_count") / F.lit(fraction)).alias("events_estimate"),
        (F.col("journeys_count") / F.lit(fraction)).alias("journeys_estimate"),
    )


def dimension_rows(records: DataFrame, keep=()) -> DataFrame:
    """One row for each valid line and each mode of a record: ``kind`` (line or mode) and ``dimension``.

    A NULL mode, or an empty or missing list, gives UNKNOWN. Both kinds come from a single ``explode``.
    """
    line, modes = F.col("line"), F.col("modes")
    mode_items = F.when(F.coalesce(F.size(modes), F.lit(0)) > 0, modes).otherwise(F.array(F.lit(None).cast("string")))
    dims = F.concat(
        F.when(is_valid_line(line), F.array(F.struct(F.lit("line").alias("kind"), line.alias("dimension"))))
        .otherwise(F.array().cast("array<struct<kind:string,dimension:string>>")),
        F.transform(mode_items, lambda m: F.struct(F.lit("mode").alias("kind"),
                                                   F.coalesce(m, F.lit(UNKNOWN_MODE)).alias("dimension"))),
    )
    return records.select(*HOUR, *keep, F.explode(dims).alias("d")).select(*HOUR, *keep, "d.kind", "d.dimension")


def hourly_dimension_counts(records: DataFrame) -> DataFrame:
    """Per hour, for each valid line and each mode: observations and distinct journeys."""
    return dimension_rows(records, ("journey",)).groupBy("kind", *HOUR, "dimension").agg(
        F.count(F.lit(1)).alias("events_count"),
        F.count_distinct("journey").alias("distinct_journeys"),
    )
