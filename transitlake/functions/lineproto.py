"""Metric line protocol, rendered with Spark expressions on the executors.

A point is ``measurement,tag=v,... field=<int>i,... <time>``: tags sorted by
key, comma, space and '=' in tag keys and values escaped with a backslash,
integer fields suffixed with ``i`` and NULL fields left out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def escape_tag(value: Column) -> Column:
    """Backslash-escape comma, space and '=' in a tag key or value."""
    return F.regexp_replace(value, r"([,= ])", r"\\$1")


def escape_measurement(value: Column) -> Column:
    return F.regexp_replace(value, r"([, ])", r"\\$1")


def encode_tags(tags: Column) -> Column:
    """``k1=v1,k2=v2`` from a ``MAP<STRING,STRING>``, sorted by key; NULL or empty values dropped."""
    entries = F.array_sort(F.map_entries(tags))
    kept = F.filter(entries, lambda e: e["value"].isNotNull() & (e["value"] != ""))
    return F.array_join(
        F.transform(kept, lambda e: F.concat(escape_tag(e["key"]), F.lit("="), escape_tag(e["value"]))),
        ",",
    )


def encode_int_fields(fields: Column) -> Column:
    """``a=1i,b=2i`` from a ``MAP<STRING,BIGINT>``, sorted by key; NULL fields left out."""
    entries = F.array_sort(F.map_entries(fields))
    kept = F.filter(entries, lambda e: e["value"].isNotNull())
    return F.array_join(
        F.transform(kept, lambda e: F.concat(escape_tag(e["key"]), F.lit("="), e["value"].cast("string"), F.lit("i"))),
        ",",
    )


def encode_point(measurement: Column, tags: Column, fields: Column, time_value: Column,
                 float_fields: Column | None = None) -> Column:
    """One line of line protocol; ``time_value`` is an integer in the point's precision.

    Integer and float fields are merged into one key-sorted field list.
    """
    tag_text = encode_tags(tags)
    head = F.when(F.length(tag_text) > 0, F.concat(escape_measurement(measurement), F.lit(","), tag_text)) \
        .otherwise(escape_measurement(measurement))
    field_text = encode_int_fields(fields)
    if float_fields is not None:
        both = F.concat(
            F.transform(F.filter(F.map_entries(fields), lambda e: e["value"].isNotNull()),
                        lambda e: F.struct(e["key"].alias("k"), F.concat(e["value"].cast("string"), F.lit("i")).alias("v"))),
            F.transform(F.filter(F.map_entries(float_fields), lambda e: e["value"].isNotNull() & ~F.isnan(e["value"])),
                        lambda e: F.struct(e["key"].alias("k"), e["value"].cast("string").alias("v"))),
        )
        field_text = F.array_join(
            F.transform(F.array_sort(both), lambda e: F.concat(escape_tag(e["k"]), F.lit("="), e["v"])), ","
        )
    return F.concat_ws(" ", head, field_text, time_value.cast("string"))


def epoch_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)


def epoch_nanos(ts: Column) -> Column:
    return F.unix_micros(ts) * F.lit(1000)
