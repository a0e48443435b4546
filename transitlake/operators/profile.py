"""Profiles of the feed's shape: completeness, branch presence, field paths and types."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.frames import record_batches
from transitlake.sources.snapshots import BRANCHES, PRESENCE_SCHEMA, with_document

FIELD_TYPES_SCHEMA = "snapshot_id bigint, copy_file string, copy_row bigint, field_path string, json_type string, is_key boolean"
_FIELD_TYPES = pa.schema([("snapshot_id", pa.int64()), ("copy_file", pa.string()), ("copy_row", pa.int64()),
                          ("field_path", pa.string()), ("json_type", pa.string()), ("is_key", pa.bool_())])


def completeness_counts(records: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row: total rows and, per output name, rows where the given column is not NULL.

    An empty string or an empty list counts as present. Empty input gives zeros.
    """
    aggs = [F.count(F.lit(1)).alias("rows_total")]
    aggs += [F.count(F.col(c)).alias(name) for name, c in columns.items()]
    return records.agg(*aggs)


def branch_flags(snapshots: DataFrame, keep=()) -> DataFrame:
    """Per snapshot row, whether each delivery branch is present and not JSON null."""
    delivery = F.col("doc")["Siri"]["ServiceDelivery"]
    flags = {
        f"has_{code.lower()}": F.coalesce(delivery[name].isNotNull(), F.lit(False))
        for code, name in BRANCHES.items()
    }
    return with_document(snapshots, PRESENCE_SCHEMA).select("snapshot_id", *keep, *[v.alias(k) for k, v in flags.items()])


def branch_presence(flags: DataFrame) -> DataFrame:
    """Documents carrying each branch. Copies share their ``snapshot_id``, so a
    distinct count of ids counts each document once without removing copies."""

    def documents_with(flag):
        return F.count_distinct(F.when(F.col(flag), F.col("snapshot_id"))).cast("bigint")

    return flags.agg(
        documents_with("has_vm").alias("vmd_count"),
        documents_with("has_sm").alias("smd_count"),
        documents_with("has_et").alias("etd_count"),
    )


def _json_type(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "integer"
    if isinstance(value, float):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def document_field_types(doc) -> set[tuple[str, str, bool]]:
    """Distinct ``(path, json type, is an object key)`` of one decoded JSON document.

    Object keys join with '.', each list level adds '[]'. Iterative, so deep
    documents do not hit the recursion limit.
    """
    out: set[tuple[str, str, bool]] = set()
    stack = [(doc, "")]
    while stack:
        node, prefix = stack.pop()
        if isinstance(node, dict):
            for key, value in node.items():
                path = f"{prefix}.{key}" if prefix else key
                out.add((path, _json_type(value), True))
                stack.append((value, path))
        elif isinstance(node, list):
            path = f"{prefix}[]"
            for value in node:
                out.add((path, _json_type(value), False))
                stack.append((value, path))
    return out


def _field_types_of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for *keys, payload in zip(*batch.columns):
            if not payload.is_valid:
                continue
            try:
                doc = json.loads(payload.as_py())
            except ValueError:
                continue
            keys = tuple(key.as_py() for key in keys)
            yield from (keys + found for found in document_field_types(doc))


def _field_types_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return record_batches(_field_types_of_rows(batches), _FIELD_TYPES)


def field_types(snapshots: DataFrame) -> DataFrame:
    """Distinct field paths and JSON types of every decodable document.

    Generic traversal of arbitrary keys has no built-in Spark expression, so
    each document is decoded by Python's JSON parser inside the task (Arrow
    batches via ``mapInArrow``); only the distinct paths leave the task, and
    counting them is an ordinary Spark aggregation. A task holds one decoded
    document at a time and hands on its paths in small batches.
    """
    return snapshots.select("snapshot_id", "copy_file", "copy_row", "payload").mapInArrow(
        _field_types_of_batches, FIELD_TYPES_SCHEMA
    )


def field_path_counts(types: DataFrame) -> DataFrame:
    """Per key path, the number of documents holding it at least once."""
    return types.where(F.col("is_key")).groupBy("field_path").agg(
        F.count_distinct("snapshot_id").alias("docs_count")
    )


# Merging the JSON types seen at one path into one type, as Spark's JSON
# schema inference does: integers widen to double beside fractions, and any
# other conflict falls back to string. JSON null alone stays "null".
_INFERRED_TYPE = """
CASE WHEN size(non_null) = 0 THEN 'null'
     WHEN size(non_null) = 1 THEN
       CASE non_null[0] WHEN 'integer' THEN 'bigint' WHEN 'number' THEN 'double'
                        WHEN 'object' THEN 'struct' ELSE non_null[0] END
     WHEN size(non_null) = 2 AND array_contains(non_null, 'integer') AND array_contains(non_null, 'number')
       THEN 'double'
     ELSE 'string' END
"""


def schema_profile(types: DataFrame) -> DataFrame:
    """Every field path (keys and list elements) with its inferred type.

    ``json_types`` lists what was seen, ``nullable`` whether JSON null was
    among them, ``docs_count`` how many documents hold the path.
    """
    per_path = types.groupBy("field_path").agg(
        F.array_sort(F.collect_set("json_type")).alias("json_types"),
        F.count_distinct("snapshot_id").alias("docs_count"),
    )
    return per_path.withColumn("non_null", F.array_remove(F.col("json_types"), "null")).select(
        "field_path",
        F.expr(_INFERRED_TYPE).alias("inferred_type"),
        F.array_join("json_types", ",").alias("json_types"),
        F.array_contains("json_types", "null").alias("nullable"),
        "docs_count",
    )
