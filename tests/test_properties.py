"""Property tests: path keys and line-protocol escaping against plain-Python versions."""

import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from transitlake.functions.lineproto import encode_int_fields, encode_tags
from transitlake.functions.paths import path_date, path_hour, path_source

segment_text = st.text(alphabet="ab_-=7. ", min_size=0, max_size=6)
hours = st.one_of(st.integers(0, 99).map(str), st.integers(0, 9).map(lambda h: f"0{h}"), segment_text)
dates = st.one_of(st.dates().map(lambda d: d.isoformat()), segment_text)


@st.composite
def paths(draw):
    parts = ["hdfs://nn/data"]
    if draw(st.booleans()):
        parts.append("source=" + draw(st.text(alphabet="abc_", min_size=1, max_size=5)))
    if draw(st.booleans()):
        parts.append("dt=" + draw(dates))
    if draw(st.booleans()):
        parts.append("hr=" + draw(hours))
    parts.append(draw(st.text(alphabet="abc_.", min_size=1, max_size=8)))
    return "/".join(parts)


def expected_keys(path):
    segments = path.split("/")[1:]

    def value(name):
        for seg in segments:
            if seg.startswith(name + "="):
                return seg[len(name) + 1:]
        return None

    source = value("source") or None
    dt = value("dt")
    hr = value("hr")
    dt = dt if dt is not None and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", dt) else None
    hr = hr.zfill(2) if hr is not None and re.fullmatch(r"[0-9]{1,2}", hr) else None
    return source, dt, hr


@settings(max_examples=25, deadline=None)
@given(st.lists(paths(), min_size=1, max_size=40))
def test_path_keys(spark, batch):
    df = spark.createDataFrame([(p,) for p in batch], "path string")
    got = [tuple(r) for r in df.select(path_source(F.col("path")), path_date(F.col("path")),
                                       path_hour(F.col("path"))).collect()]
    assert got == [expected_keys(p) for p in batch]


def escape(text):
    return re.sub(r"([,= ])", r"\\\1", text)


tag_values = st.text(alphabet="ab ,=é\\", min_size=0, max_size=6)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(tag_values, tag_values, st.one_of(st.none(), st.integers(-10**12, 10**12))),
                min_size=1, max_size=30))
def test_tags_and_fields(spark, batch):
    df = spark.createDataFrame(batch, "a string, b string, n bigint")
    tags = F.create_map(F.lit("source"), F.col("a"), F.lit("feed"), F.col("b"))
    fields = F.create_map(F.lit("z_count"), F.col("n"), F.lit("a_count"), F.lit(1).cast("bigint"))
    got = [tuple(r) for r in df.select(encode_tags(tags), encode_int_fields(fields)).collect()]
    want = []
    for a, b, n in batch:
        tag_list = [f"{k}={escape(v)}" for k, v in sorted({"source": a, "feed": b}.items()) if v]
        field_list = ["a_count=1i"] + ([f"z_count={n}i"] if n is not None else [])
        want.append((",".join(tag_list), ",".join(field_list)))
    assert got == want


BRANCH_KEYS = ["VehicleMonitoringDelivery", "StopMonitoringDelivery", "EstimatedTimetableDelivery"]


def python_reason(payload):
    """The rejection rules, written with Python's strict JSON decoder."""
    import json

    if payload is None:
        return "null_payload"
    if payload.strip(" \t\n\r\f\v") == "":
        return "empty"
    try:
        doc = json.loads(payload)
    except ValueError:
        return "malformed_json"
    if not isinstance(doc, dict) or not isinstance(doc.get("Siri"), dict):
        return "no_siri_root"
    delivery = doc["Siri"].get("ServiceDelivery")
    if not isinstance(delivery, dict) or not any(delivery.get(k) is not None for k in BRANCH_KEYS):
        return "no_delivery"
    return None


branch_values = st.one_of(st.none(), st.just([]), st.just([{}]), st.just([{"VehicleActivity": [{"x": 1}]}]))


@st.composite
def payloads(draw):
    delivery = {k: draw(branch_values) for k in BRANCH_KEYS if draw(st.booleans())}
    doc = draw(st.sampled_from([
        {"Siri": {"ServiceDelivery": delivery}},
        {"Siri": {"ServiceDelivery": delivery, "ProducerRef": "é"}},
        {"Siri": {}},
        {"error": {"code": 500}},
    ]))
    text = json.dumps(doc, ensure_ascii=False)
    shape = draw(st.sampled_from(["whole", "truncated", "trailing", "brace", "scalar", "list", "blank", "null"]))
    if shape == "truncated":
        return text[: draw(st.integers(1, max(1, len(text) - 1)))]
    if shape == "trailing":
        return text + " x"
    if shape == "brace":
        return text + "}"
    if shape == "scalar":
        return '"Siri"'
    if shape == "list":
        return f"[{text}]"
    if shape == "blank":
        return draw(st.sampled_from(["", " ", "\n\t "]))
    if shape == "null":
        return None
    return text


@settings(max_examples=15, deadline=None)
@given(st.lists(payloads(), min_size=1, max_size=40))
def test_validation_reasons(spark, batch):
    from transitlake.operators.validate import with_reason

    df = spark.createDataFrame([(p,) for p in batch], "payload string")
    got = [r[0] for r in with_reason(df).select("reason").collect()]
    assert got == [python_reason(p) for p in batch]
