"""Decoding dirty messages, quarantine reasons and JSON encoding round trips."""

from __future__ import annotations

import datetime as dt
import json
import math

from frostline.operators import decode, encode, quarantine, sensors
from frostline.sources.feeds import conform_feed

T = dt.datetime(2026, 3, 2, 10, 0, 0)

# Messages made up for the test, covering each decoding rule.
SENSOR_MESSAGES = [
    '{"vehicle_id": 7, "temperature": 3.5, "humidity": 40, "radiation": 1000.5, "speed": 12.0, '
    '"location": {"latitude": 1.5, "longitude": -2.5, "altitude": 9}, "timestamp": "2026-03-02T10:00:05"}',
    '{"vehicle_id": "07", "temperature": "7.5", "humidity": NaN, "timestamp": "2026-03-02 10:00:06", "fw": "1.2"}',
    '{"vehicle_id": true, "temperature": "NaN", "location": [1, 2], "timestamp": "2026/03/02 10:00"}',
    '{"vehicle_id": 9, "temperature": 4.0, "humidity": 41.',
    '[{"vehicle_id": 5}]',
    None,
    '{}',
    '{"vehicle_id": "  ", "temperature": 5, "timestamp": 20260302}',
]


def _feed(spark, messages):
    rows = [(i, 0, b"k", m.encode() if m is not None else None, T) for i, m in enumerate(messages)]
    return conform_feed(spark.createDataFrame(rows, "msg_offset long, msg_partition int, msg_key binary, "
                                                    "value binary, msg_time timestamp"))


def test_sensor_decoding_rules(spark):
    rows = {r.msg_offset: r for r in decode.decode_sensor(_feed(spark, SENSOR_MESSAGES)).collect()}
    assert len(rows) == len(SENSOR_MESSAGES)
    r = rows[0]
    assert (r.vehicle_id, r.temperature, r.humidity, r.latitude, r.longitude) == ("7", 3.5, 40.0, 1.5, -2.5)
    assert r.ts == dt.datetime(2026, 3, 2, 10, 0, 5)
    r = rows[1]
    assert r.vehicle_id == "07" and r.temperature is None and math.isnan(r.humidity)
    assert r.ts == dt.datetime(2026, 3, 2, 10, 0, 6)
    r = rows[2]
    assert r.vehicle_id is None and r.temperature is None and r.latitude is None
    assert r.timestamp == "2026/03/02 10:00" and r.ts is None
    for i in (3, 4, 5, 6):
        r = rows[i]
        assert all(getattr(r, c) is None for c in ("vehicle_id", "temperature", "humidity", "timestamp", "ts"))
    assert rows[7].timestamp is None and rows[7].temperature == 5.0


def test_sensor_quarantine_reasons(spark):
    decoded = decode.decode_sensor(_feed(spark, SENSOR_MESSAGES), keep_value=True)
    reasons = {r.msg_offset: r.reason for r in quarantine.sensor_quarantine(decoded).collect()}
    assert reasons == {2: "no_vehicle", 3: "unreadable", 4: "unreadable", 5: "unreadable",
                       6: "no_vehicle", 7: "no_vehicle"}


def test_order_and_factory_int_fields(spark):
    orders = ['{"hospital_id": 3, "vaccine_id": 2, "quantity": "7", "timestamp": "2026-03-02 10:00:00", '
              '"expected_delivery": "2026-03-04T10:00:00"}',
              '{"hospital_id": 2.5, "vaccine_id": 2.0, "quantity": 12}']
    rows = decode.decode_orders(_feed(spark, orders)).orderBy("msg_offset").collect()
    assert (rows[0].hospital_id, rows[0].vaccine_id, rows[0].warehouse_id, rows[0].quantity) == (3, 2, 2, None)
    assert rows[0].expected_ts == dt.datetime(2026, 3, 4, 10)
    assert (rows[1].hospital_id, rows[1].vaccine_id, rows[1].quantity) == (None, None, 12)
    factory = ['{"factory_id": 1, "vaccine_id_1": 3, "quantity_id_1": 60, "batch_id_1": 1001, '
               '"vaccine_id_2": 3, "quantity_id_2": "70", "batch_id_2": 2001, "timestamp": "2026-03-02 10:00:00"}']
    f = decode.decode_factory(_feed(spark, factory)).collect()[0]
    assert (f.vaccine_id_1, f.quantity_id_1, f.vaccine_id_2, f.quantity_id_2) == (3, 60, 3, None)
    reasons = quarantine.factory_quarantine(decode.decode_factory(_feed(spark, factory), keep_value=True)).collect()
    assert [r.reason for r in reasons] == ["bad_line_2"]


def test_flag_boundaries(spark):
    cases = [(2.0, 54.9, 1379.9, False), (8.0, 20.0, 900.0, False), (1.99, 20.0, 900.0, True),
             (8.01, 20.0, 900.0, True), (5.0, 55.0, 900.0, True), (5.0, 20.0, 1380.0, True),
             (None, 20.0, 900.0, False), (None, 60.0, 900.0, True), (float("nan"), 20.0, 900.0, True),
             (None, None, None, False)]
    df = spark.createDataFrame([(i, *c[:3]) for i, c in enumerate(cases)],
                               "i int, temperature double, humidity double, radiation double")
    got = {r.i: r.violation_flag for r in sensors.flag_violations(df).collect()}
    assert got == {i: c[3] for i, c in enumerate(cases)}


def test_trailing_window_is_inclusive(spark):
    base = dt.datetime(2026, 3, 2)
    df = spark.createDataFrame([(s, base + dt.timedelta(seconds=s)) for s in (12, 13, 20, 25)], "s int, ts timestamp")
    kept = sorted(r.s for r in sensors.trailing(df, dt.timedelta(seconds=7), base + dt.timedelta(seconds=20)).collect())
    assert kept == [13, 20, 25]


def test_flagged_message_round_trip(spark):
    readings = decode.decode_sensor(_feed(spark, SENSOR_MESSAGES[:3] + [
        '{"vehicle_id": 4, "temperature": NaN, "humidity": 30, "location": {"latitude": 2.0}}']))
    flagged = sensors.flag_violations(readings)
    encoded = encode.encode_flagged(flagged)
    for r in encoded.collect():
        msg = json.loads(r.value)
        assert r.key == (r.vehicle_id.encode() if r.vehicle_id is not None else None)
        assert "violation_flag" in msg and all(v is not None for v in msg.values())
        if r.temperature is not None and math.isnan(r.temperature):
            assert '"temperature":NaN' in r.value
    # Decoding the published value with the sensor schema gives the row back.
    messages = encoded.select("msg_offset", "msg_partition", "key", "value", "msg_time")
    back = decode.decode_sensor(conform_feed(messages.withColumnRenamed("key", "msg_key")
                                             .withColumn("value", messages["value"].cast("binary"))))
    cols = ["vehicle_id", "temperature", "humidity", "radiation", "speed", "latitude", "longitude", "timestamp"]
    first = {r.msg_offset: tuple(r[c] for c in cols) for r in readings.collect()}
    second = {r.msg_offset: tuple(r[c] for c in cols) for r in back.collect()}
    assert first.keys() == second.keys()
    for k in first:
        for a, b in zip(first[k], second[k]):
            assert a == b or (isinstance(a, float) and math.isnan(a) and math.isnan(b))


def test_inventory_update_message(spark):
    df = spark.createDataFrame([(1, 1, 40, "2026-03-02 10:00:00"), (2, 2, -5, None)],
                               "warehouse_id int, vaccine_id int, quantity long, timestamp string")
    msgs = [json.loads(r.value) for r in encode.encode_inventory_updates(df).orderBy("warehouse_id").collect()]
    assert msgs == [{"warehouse_id": 1, "vaccine_id": 1, "quantity": 40, "timestamp": "2026-03-02 10:00:00"},
                    {"warehouse_id": 2, "vaccine_id": 2, "quantity": -5}]
