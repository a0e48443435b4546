"""One row per transport mode of a record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN_MODE = "UNKNOWN"


def explode_modes(records: DataFrame, modes: str = "modes", keep_empty: bool = True) -> DataFrame:
    """Replace the ``modes`` list by one ``mode`` row per element.

    A NULL element reads as ``UNKNOWN``. With ``keep_empty`` an empty or NULL
    list gives one ``UNKNOWN`` row, as the dashboards expect; without it such
    records give no row, which is what a plain ``explode`` does.
    """
    items = F.col(modes)
    if keep_empty:
        items = F.when(F.coalesce(F.size(items), F.lit(0)) > 0, items).otherwise(F.array(F.lit(None).cast("string")))
    others = [c for c in records.columns if c != modes]
    return records.select(*others, F.explode(items).alias("mode")).withColumn(
        "mode", F.coalesce(F.col("mode"), F.lit(UNKNOWN_MODE))
    )
