"""Which payloads count as one complete JSON value (all made up for the test)."""

import pytest
from pyspark.sql import functions as F

from transitlake.operators.validate import is_well_formed


@pytest.mark.parametrize("payload,fine", [
    ('{"a": 1}', True), ("[]", True), ("{'a': 1}", False), ('{"a": NaN}', False), ('{"a": 1},"x":{"b": 2}', False),
    ('{"a": 1} trailing', False), ('{"a": 1', False), ('{"a": 1}}', False), ('{"a": 1}, {"b": 2}', False), ("5", True),
])
def test_well_formed(spark, payload, fine):
    row = spark.createDataFrame([(payload,)], "payload string").select(is_well_formed(F.col("payload"))).first()
    assert row[0] is fine
