"""Jobs over pre-flattened vehicle records (``vehicle_records``).

Hour keys come from the ``dt=`` and ``hr=`` segments of each record's file
path; records whose path lacks either are left out of hourly counts. Repeated
rows (a file read twice) count each time, as the line job always counted them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.functions.names import normalized_name
from transitlake.functions.paths import path_date, path_hour, path_source
from transitlake.functions.times import hour_start, iso_instant, seconds_between
from transitlake.operators import activity, modes, profile, usage
from transitlake.session import new_work_path, use_utc
from transitlake.sinks.tables import add_by_key, materialize, read_if_exists, staged_merge, write_partitions
from transitlake.sources.flat import flat_records, read_flat_json, read_vehicle_records, typed_flat_records

LINE_COUNT_SCHEMA = "line string, events_count bigint, dt string, hr string"
FLAT_TABLE_SCHEMA = (
    "record_path string, source string, line string, modes array<string>, journey string, "
    "recorded_at timestamp, destination_name string, received_ts timestamp, zone string, dt string, hr string"
)


def flat_line_hourly_events_from_json(spark: SparkSession, base: str) -> DataFrame:
    """Observations per valid line and hour, read straight from flat JSON record files under ``base``."""
    use_utc(spark)
    return activity.line_hourly_events(activity.with_hour_keys_only(flat_records(read_flat_json(spark, base))))


def _flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return flat_records(read_vehicle_records(spark, tables_dir))


def _hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.with_hour_keys_only(_flat(spark, tables_dir))


def read_flat_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle record with hour keys from its file path, line, modes and normalised journey id."""
    return _flat(spark, tables_dir).select("record_path", "dt", "hr", "line", "modes", "journey")


def partition_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source, date and hour keys of each distinct record file path."""
    use_utc(spark)
    paths = read_vehicle_records(spark, tables_dir).select("record_path").distinct()
    path = F.col("record_path")
    return paths.select(
        "record_path",
        path_source(path).alias("source"),
        path_date(path).alias("dt"),
        path_hour(path).alias("hr"),
    ).withColumn("complete", F.col("dt").isNotNull() & F.col("hr").isNotNull())


def explode_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per mode of each record; a NULL element, empty or missing list reads as UNKNOWN."""
    return modes.explode_modes(_flat(spark, tables_dir).select("dt", "hr", "line", "modes"))


def explode_modes_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mode rows as a plain explode gives them: records with an empty or missing list give none."""
    return modes.explode_modes(_flat(spark, tables_dir).select("dt", "hr", "line", "modes"), keep_empty=False)


def flat_line_hourly_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations per valid line per path hour; repeated rows count each time."""
    return activity.line_hourly_events(_hourly(spark, tables_dir))


def flat_line_hourly_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct journey ids per valid line per path hour (0 when none is known)."""
    return activity.line_hourly_journeys(_hourly(spark, tables_dir))


def approx_line_hourly_journeys(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of distinct journeys per valid line and hour, for when exact counts cost too much."""
    return activity.approx_line_hourly_journeys(_hourly(spark, tables_dir), rsd)


def flat_mode_hourly_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mode rows per path hour, UNKNOWN included, records with any line."""
    return activity.mode_hourly_events(_hourly(spark, tables_dir))


def flat_top_lines_per_hour(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` lines with the most observations in each path hour; ties go to the smaller line."""
    return activity.top_per_hour(activity.line_hourly_events(_hourly(spark, tables_dir)), "events_count", n)


def completeness_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total records and how many carry a line, a mode list and a journey reference."""
    use_utc(spark)
    records = read_vehicle_records(spark, tables_dir).select(
        F.col("line_ref.value").alias("line"), "vehicle_mode", "dated_vehicle_journey_ref")
    return profile.completeness_counts(records, {
        "line_present": "line", "modes_present": "vehicle_mode", "journey_present": "dated_vehicle_journey_ref",
    })


def sampled_line_counts(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: str = "") -> DataFrame:
    """Per-line hourly counts on a repeatable journey sample, with scaled-up estimates."""
    return activity.sampled_line_counts(_hourly(spark, tables_dir), fraction, seed)


def materialize_flat_records(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Store typed records partitioned by date and hour; rows without hour keys go to quarantine.

    One pass over the records writes both: ``<output>/zone=records/dt=…/hr=…``
    holds the typed records, ``<output>/zone=quarantine`` the rows whose path
    lacks a date or hour (with their ``record_path``). Each task writes the
    hours of its own input files, so no shuffle is needed. Rerunning replaces
    the partitions it writes.
    """
    use_utc(spark)
    output = output or new_work_path(spark, "flat-records")
    raw = read_vehicle_records(spark, tables_dir)
    typed = typed_flat_records(raw, keep=("record_path",))
    zone = F.when(F.col("dt").isNotNull() & F.col("hr").isNotNull(), F.lit("records")).otherwise(F.lit("quarantine"))
    write_partitions(typed.withColumn("zone", zone), output, ["zone", "dt", "hr"])
    stored = spark.read.schema(FLAT_TABLE_SCHEMA).parquet(output).where(F.col("zone") == "records")
    return stored.select("dt", "hr", "source", "line", "modes", "journey", "recorded_at", "destination_name",
                         "received_ts")


def incremental_line_hourly_upsert(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Keep hourly line counts current by merging one arrival day of records at a time.

    Arrival days are the UTC days of ``received_ts``. One aggregation over the
    records counts them by arrival day, hour and line (map-side combined) and
    is stored; then each day, in order, is added into the stored table with
    ``staged_merge``, which rewrites only the hours that day touches and never
    applies a day twice. Late files add to hours first written days earlier.
    The final stored table is returned.
    """
    use_utc(spark)
    table = table or new_work_path(spark, "line-hourly")
    arrivals = read_vehicle_records(spark, tables_dir).withColumn(
        "arrival_day", F.date_format(F.col("received_ts"), "yyyyMMdd").cast("bigint"))
    records = activity.with_hour_keys_only(flat_records(arrivals, keep=("arrival_day",)))
    by_day = materialize(
        activity.valid_lines(records).groupBy("arrival_day", "dt", "hr", "line")
        .agg(F.count(F.lit(1)).alias("events_count")),
        new_work_path(spark, "line-hourly-arrivals"),
    )
    days = [r["arrival_day"] for r in by_day.select("arrival_day").distinct().orderBy("arrival_day").collect()]
    merge = add_by_key(["dt", "hr", "line"], ["events_count"])
    for day in days:
        batch = by_day.where(F.col("arrival_day") == day).select("line", "events_count", "dt", "hr")
        staged_merge(spark, batch, table, ["dt", "hr"], merge, day)
    stored = read_if_exists(spark, table, LINE_COUNT_SCHEMA)
    if stored is None:  # no records yet
        stored = spark.createDataFrame([], LINE_COUNT_SCHEMA)
    return stored.select("dt", "hr", "line", "events_count")


JOURNEY_SUMMARY_SCHEMA = "line string, journeys binary, dt string, hr string"


def store_line_journeys(records: DataFrame, table: str, batch_id: int) -> None:
    """Add records to the stored summaries of journeys per line and hour; only hours that they touch are written."""
    summaries = usage.journey_summaries(records).select("line", "journeys", "dt", "hr")
    staged_merge(records.sparkSession, summaries, table, ["dt", "hr"], usage.add_journeys, batch_id)


def line_journeys_between(spark: SparkSession, table: str, start: str, end: str) -> DataFrame:
    """Distinct journeys per line from the hour ``start`` up to, not including, ``end`` (``yyyy-MM-dd HH``), from summaries alone."""
    use_utc(spark)
    hour, at = hour_start(F.col("dt"), F.col("hr")), lambda text: hour_start(F.lit(text[:10]), F.lit(text[11:]))
    stored = spark.read.schema(JOURNEY_SUMMARY_SCHEMA).parquet(table).where(F.col("dt").between(start[:10], end[:10]))  # reads only these dates
    return usage.distinct_journeys(stored.where((hour >= at(start)) & (hour < at(end))))


def line_journeys_by_period(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Distinct journeys per line for each UTC day and each week from Monday on, estimated from stored hourly summaries.

    Records that arrived on a later day than their hour's are added to its
    summary afterwards. The summaries at ``table`` answer any other range too
    (``line_journeys_between``).
    """
    use_utc(spark)
    table = table or new_work_path(spark, "line-journeys")
    arrivals = read_vehicle_records(spark, tables_dir)
    records = activity.with_hour_keys_only(flat_records(arrivals, keep=("received_ts",)))
    day = F.try_to_date("dt", "yyyy-MM-dd")
    late = F.to_date("received_ts") > day
    for batch_id, some in enumerate((~late, late)):
        store_line_journeys(records.where(day.isNotNull() & some), table, batch_id)
    stored = read_if_exists(spark, table, JOURNEY_SUMMARY_SCHEMA)
    stored = spark.createDataFrame([], JOURNEY_SUMMARY_SCHEMA) if stored is None else stored
    starts = F.create_map(F.lit("day"), day, F.lit("week"), F.trunc(day, "week").cast("date"))
    periods = stored.select("line", "journeys", F.explode(starts).alias("period", "start")).withColumn("start_dt", F.date_format("start", "yyyy-MM-dd"))
    return usage.distinct_journeys(periods, "period", "start_dt")


def line_activity_drops(spark: SparkSession, tables_dir: str, days: int = 7, least: float = 3, share: float = 0.5) -> DataFrame:
    """Hours in which a line ran less than half of its usual journeys at that time of day, as the basis for alerts."""
    return usage.activity_drops(_hourly(spark, tables_dir), days, least, share)


def destination_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destination names regardless of case, padding and kind of accents, with each raw spelling and its records.

    Only distinct spellings are normalised.
    """
    use_utc(spark)
    spellings = read_vehicle_records(spark, tables_dir).where("destination_name is not null").groupBy(
        F.col("destination_name").alias("spelling")).agg(F.count("*").alias("records_count"))
    named = spellings.withColumn("name", normalized_name("spelling"))
    return named.select("name", "spelling", "records_count", F.count("*").over(Window.partitionBy("name")).alias("spellings_count"))


def stale_vehicle_records(spark: SparkSession, tables_dir: str, staleness_s: float = 3600) -> DataFrame:
    """Records observed more than ``staleness_s`` before the file that carries them was written.

    The file time is the stamp in the record's file name; the observation
    time is ``recorded_at_time`` read as an ISO-8601 instant. Repeated rows
    are kept, as every count of the flat route keeps them.
    """
    use_utc(spark)
    raw = read_vehicle_records(spark, tables_dir)
    stamp = F.regexp_extract(F.col("record_path"), r"([0-9]{8}T[0-9]{6}Z)\.json$", 1)
    rows = flat_records(raw, keep=("recorded_at_time",)).select(
        "record_path", "dt", "hr", "line", "journey",
        iso_instant(F.col("recorded_at_time")).alias("recorded_at"),
        F.try_to_timestamp(F.nullif(stamp, F.lit("")), F.lit("yyyyMMdd'T'HHmmss'Z'")).alias("file_ts"),
    )
    return rows.withColumn("stale_s", seconds_between(F.col("recorded_at"), F.col("file_ts"))).where(
        F.col("stale_s") > F.lit(float(staleness_s)))
