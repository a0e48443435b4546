"""Payload validation: one decision and at most one reason per snapshot.

Reasons, first that applies:

* ``null_payload``   the payload is NULL
* ``empty``          empty or only white space
* ``malformed_json`` not one complete JSON value (e.g. truncated)
* ``no_siri_root``   not an object whose key ``Siri`` holds an object
* ``no_delivery``    ``Siri.ServiceDelivery`` missing, or none of the three
                     delivery branches present and not JSON ``null``
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.sources.snapshots import BRANCHES, PRESENCE_SCHEMA, with_document, wrapped

REASONS = ["null_payload", "empty", "malformed_json", "no_siri_root", "no_delivery"]


def is_well_formed(payload: Column) -> Column:
    """One complete JSON value by the strict rules: double quotes and finite numbers only.

    The parser reads every token of the payload but skips its contents, so no
    field can fail on its type. A payload that goes on after its value, as in
    ``{},"x":{}``, gives the wrapper a further key.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    sentinel = F.from_json(wrapped(payload), "sentinel int", strict)["sentinel"]
    keys = F.json_object_keys(wrapped(payload))
    return F.coalesce((sentinel == 1) & (keys == F.array(F.lit("v"), F.lit("sentinel"))), F.lit(False))


def with_reason(snapshots: DataFrame) -> DataFrame:
    """Add ``reason``, why a snapshot is rejected; NULL for a valid one."""
    payload, siri = F.col("payload"), F.col("doc")["Siri"]
    delivery = siri["ServiceDelivery"]
    any_branch = F.coalesce(*[delivery[name] for name in BRANCHES.values()]).isNotNull()
    reason = (
        F.when(payload.isNull(), "null_payload")
        .when(payload.rlike(r"^\s*$"), "empty")
        .when(~is_well_formed(payload), "malformed_json")
        .when(siri.isNull(), "no_siri_root")
        .when(~any_branch, "no_delivery")
    )
    return with_document(snapshots, PRESENCE_SCHEMA).withColumn("reason", reason).drop("doc")


def validate_payloads(snapshots: DataFrame, keep=()) -> DataFrame:
    """``valid`` and ``reason`` for each snapshot row."""
    return with_reason(snapshots).select(
        "snapshot_id", "hdfs_path", F.col("reason").isNull().alias("valid"), "reason", *keep
    )
