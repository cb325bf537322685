"""Property checks: decoding matches a plain-Python reading of the rules; encoding round-trips."""

from __future__ import annotations

import datetime as dt
import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from frostline.operators import decode, encode, sensors
from frostline.sources.feeds import conform_feed

T = dt.datetime(2026, 3, 2)
INT_FIELDS = ["hospital_id", "vaccine_id", "quantity"]

# Field values made up for the test: each JSON type a producer might send.
json_value = st.one_of(
    st.none(), st.booleans(), st.integers(-2**40, 2**40), st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.text(alphabet="0123456789 -:T", max_size=12), st.just({"a": 1}), st.just([1, 2]))


def _feed(spark, texts):
    rows = [(i, 0, None, t.encode() if t is not None else None, T) for i, t in enumerate(texts)]
    return conform_feed(spark.createDataFrame(rows, "msg_offset long, msg_partition int, msg_key binary, "
                                                    "value binary, msg_time timestamp"))


def _expected_int(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if -2**31 <= v < 2**31 else None


def _expected_text(v):
    return v if isinstance(v, str) else None


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.dictionaries(st.sampled_from(INT_FIELDS + ["timestamp", "extra"]), json_value, max_size=5),
                min_size=1, max_size=25))
def test_order_fields_follow_json_types(spark, messages):
    texts = [json.dumps(m) for m in messages]
    got = {r.msg_offset: r for r in decode.decode_orders(_feed(spark, texts)).collect()}
    for i, m in enumerate(messages):
        r = got[i]
        for f in INT_FIELDS:
            assert r[f] == _expected_int(m.get(f)), (f, m)
        ts_text = _expected_text(m.get("timestamp"))
        assert r.timestamp == ts_text, m


readings = st.fixed_dictionaries({
    "vehicle_id": st.one_of(st.none(), st.integers(0, 10**6).map(str)),
    "temperature": st.one_of(st.none(), st.just(float("nan")), st.floats(-20, 40, allow_nan=False)),
    "humidity": st.one_of(st.none(), st.floats(0, 100, allow_nan=False)),
    "radiation": st.one_of(st.none(), st.floats(800, 1600, allow_nan=False)),
    "speed": st.one_of(st.none(), st.floats(0, 90, allow_nan=False)),
    "latitude": st.one_of(st.none(), st.floats(-90, 90, allow_nan=False)),
    "longitude": st.one_of(st.none(), st.floats(-180, 180, allow_nan=False)),
    "timestamp": st.one_of(st.none(), st.just("2026-03-02T10:00:00"), st.just("2026-03-02 10:00:01")),
})


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(readings, min_size=1, max_size=30))
def test_flagged_messages_decode_back(spark, rows):
    cols = ["vehicle_id", "temperature", "humidity", "radiation", "speed", "latitude", "longitude", "timestamp"]
    df = spark.createDataFrame([(i, 0, T, *[r[c] for c in cols]) for i, r in enumerate(rows)],
                               "msg_offset long, msg_partition int, msg_time timestamp, vehicle_id string, "
                               "temperature double, humidity double, radiation double, speed double, "
                               "latitude double, longitude double, timestamp string")
    encoded = encode.encode_flagged(sensors.flag_violations(df))
    feed = encoded.select("msg_offset", "msg_partition", encoded["key"].alias("msg_key"),
                          encoded["value"].cast("binary").alias("value"), "msg_time")
    back = {r.msg_offset: r for r in decode.decode_sensor(conform_feed(feed)).collect()}
    for i, r in enumerate(rows):
        for c in cols:
            a, b = r[c], back[i][c]
            assert a == b or (isinstance(a, float) and math.isnan(a) and math.isnan(b)), (c, a, b)
