"""Pre-flattened vehicle records: one row per vehicle observation, read from flat JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.functions.journeys import journey_id_from_text
from transitlake.functions.paths import path_date, path_hour, path_source
from transitlake.functions.times import iso_instant
from transitlake.sources.tables import read_table

# The declared flat schema: every field nullable.
FLAT_RECORD_SCHEMA = (
    "LineRef struct<value: string>, VehicleMode array<string>, DatedVehicleJourneyRef string, "
    "RecordedAtTime string, DestinationName string"
)


def read_vehicle_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vehicle_records")


def read_flat_json(spark: SparkSession, base: str) -> DataFrame:
    """Read flat JSON record files under the declared schema, with the file each came from."""
    df = spark.read.schema(FLAT_RECORD_SCHEMA).option("recursiveFileLookup", "true").json(base)
    return df.select(
        F.col("_metadata.file_path").alias("record_path"),
        F.col("LineRef").alias("line_ref"),
        F.col("VehicleMode").alias("vehicle_mode"),
        F.col("DatedVehicleJourneyRef").alias("dated_vehicle_journey_ref"),
        F.col("RecordedAtTime").alias("recorded_at_time"),
        F.col("DestinationName").alias("destination_name"),
        F.col("_metadata.file_modification_time").alias("received_ts"),
    )


def flat_records(vehicle_records: DataFrame, keep=()) -> DataFrame:
    """Hour keys from the file path, the line, the mode list and the normalised journey id.

    Columns named in ``keep`` are carried along.
    """
    path = F.col("record_path")
    return vehicle_records.select(
        "record_path", *keep,
        path_date(path).alias("dt"),
        path_hour(path).alias("hr"),
        F.col("line_ref.value").alias("line"),
        F.col("vehicle_mode").alias("modes"),
        journey_id_from_text(F.col("dated_vehicle_journey_ref")).alias("journey"),
    )


def typed_flat_records(vehicle_records: DataFrame, keep=()) -> DataFrame:
    """All columns, typed: source and hour keys from the path, recorded_at as an instant."""
    path = F.col("record_path")
    return vehicle_records.select(
        *keep,
        path_date(path).alias("dt"),
        path_hour(path).alias("hr"),
        path_source(path).alias("source"),
        F.col("line_ref.value").alias("line"),
        F.col("vehicle_mode").alias("modes"),
        journey_id_from_text(F.col("dated_vehicle_journey_ref")).alias("journey"),
        iso_instant(F.col("recorded_at_time")).alias("recorded_at"),
        F.col("destination_name"),
        F.col("received_ts"),
    )
