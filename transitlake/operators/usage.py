"""How busy lines are over longer spans: journeys of any range of hours, and hours far below a line's usual level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.operators.activity import HOUR, line_hourly_journeys, valid_lines

#: 2 to this power are a distinct-count sketch's registers: estimates are off by about 0.8% (standard error).
SKETCH_BITS = 14


def journey_summaries(records: DataFrame) -> DataFrame:
    """Per valid line and hour, a distinct-count sketch of its journeys that can be merged with others."""
    journey = F.when(F.col("journey").isNotNull(), F.xxhash64("journey"))  # a sketch would leave out empty strings
    return valid_lines(records).groupBy(*HOUR, "line").agg(F.hll_sketch_agg(journey, SKETCH_BITS).alias("journeys"))


def add_journeys(existing: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge the summaries of a batch into those stored for the same hours; repeated records change nothing."""
    rows = updates if existing is None else existing.unionByName(updates)
    return rows.groupBy(*HOUR, "line").agg(F.hll_union_agg("journeys").alias("journeys"))


def distinct_journeys(summaries: DataFrame, *keys: str) -> DataFrame:
    """Distinct journeys per valid line over all given hours, or over those equal in ``keys``."""
    return summaries.groupBy(*keys, "line").agg(F.hll_sketch_estimate(F.hll_union_agg("journeys")).alias("journeys_estimate"))


def activity_drops(records: DataFrame, days: int = 7, least: float = 3, share: float = 0.5) -> DataFrame:
    """Hours in which a line had less than ``share`` of its usual journeys.

    Usual is the median at the same time of day over the ``days`` dates before,
    as far as they have records; a line without records in such an hour had 0
    journeys. Lines with fewer than ``least`` usual journeys are left out.
    Each count is sent to the dates that it is compared with, so lines and
    hours are never paired freely.
    """
    day = F.try_to_date("dt", "yyyy-MM-dd")
    real = records.where(day.isNotNull() & F.col("hr").between("00", "23"))
    covered, counts = real.select(*HOUR).distinct(), line_hourly_journeys(real)
    later = F.explode(F.sequence(F.lit(1), F.lit(days))).alias("after")
    ahead = lambda rows: rows.select("*", later).withColumn("dt", F.date_format(F.date_add(day, F.col("after")), "yyyy-MM-dd"))
    hours = ahead(covered).groupBy(*HOUR).agg(F.count("*").alias("hours")).join(covered, HOUR)
    earlier = ahead(counts).groupBy(*HOUR, "line").agg(F.collect_list("journeys_count").alias("seen")).join(hours, HOUR)
    every = F.sort_array(F.concat("seen", F.array_repeat(F.lit(0).cast("long"), (F.col("hours") - F.size("seen")).cast("int"))))
    middle = lambda up: F.element_at(every, F.floor((F.col("hours") + up) / 2).cast("int"))
    usual = earlier.select(*HOUR, "line", ((middle(1) + middle(2)) / 2).alias("usual_journeys")).where(F.col("usual_journeys") >= least)
    return usual.join(counts, [*HOUR, "line"], "left").select(
        *HOUR, "line", F.coalesce("journeys_count", F.lit(0)).alias("journeys_count"), "usual_journeys",
    ).where(F.col("journeys_count") < share * F.col("usual_journeys"))
