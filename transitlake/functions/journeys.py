"""Journey and line identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def journey_id(ref: Column) -> Column:
    """Journey id from a ``DatedVehicleJourneyRef`` read as a variant.

    The feed sends the reference either as an object ``{"value": id}`` or as
    the bare id; both forms name the same journey. A number, a list or an
    object without ``value`` names none and gives NULL.
    """
    is_text = F.schema_of_variant(ref) == "STRING"
    return F.when(is_text, F.try_variant_get(ref, "$", "string")).otherwise(F.try_variant_get(ref, "$.value", "string"))


def journey_id_from_text(ref: Column) -> Column:
    """Journey id from a flat record's reference: JSON text of an object, or the bare id.

    An object without ``value`` keeps its own text.
    """
    value = F.get_json_object(ref, "$.value")
    return F.when(F.ltrim(ref).startswith("{") & value.isNotNull(), value).otherwise(ref)


def is_valid_line(line: Column) -> Column:
    """A line counts when it is neither NULL nor empty; it is not trimmed and case matters."""
    return line.isNotNull() & (line != "")


def serialize_payload(value: Column) -> dict[str, Column]:
    """A struct or map as one line of JSON, NULL fields kept, with its UTF-8 size in bytes.

    Spark's JSON writer leaves non-ASCII characters unescaped, so the byte
    size (``octet_length``) differs from the character count for such text.
    """
    text = F.to_json(value, {"ignoreNullFields": "false"})
    return {"json": text, "payload_bytes": F.octet_length(text).cast("bigint")}
