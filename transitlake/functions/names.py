"""Names brought to one spelling."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0                　"


def normalized(name: str) -> str:
    """Without outer white space, composed (NFC) and fully case-folded, which Spark's own functions don't do."""
    folded = unicodedata.normalize("NFC", name.strip(WHITE_SPACE)).casefold()
    return unicodedata.normalize("NFC", folded)


@F.pandas_udf(StringType())
def normalized_name(names: pd.Series) -> pd.Series:
    return names.map(normalized, na_action="ignore")
