"""Odd messages, empty feeds, late first arrivals and failing outputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from frostline.operators import decode, sensors
from frostline.plans import queries
from frostline.sources.feeds import FEED_SCHEMA
from frostline.streaming import flows, runs

NOON = dt.datetime(2026, 3, 2, 12)


def feed_of(spark, values, times=None):
    """A made-up feed with one record per value."""
    rows = [(i, 0, None, bytearray(v.encode()), times[i] if times else NOON) for i, v in enumerate(values)]
    by_name = [dict(zip(("msg_offset", "msg_partition", "msg_key", "value", "msg_time"), r)) for r in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in FEED_SCHEMA.fields) for r in by_name], FEED_SCHEMA)


@pytest.mark.parametrize("decoder, field", [
    (decode.decode_sensor, "vehicle_id"), (decode.decode_orders, "hospital_id"), (decode.decode_factory, "factory_id")])
def test_only_one_whole_json_object_is_read(spark, decoder, field):
    good = f'{{"{field}": 7, "timestamp": "2026-03-02 10:00:00"}}'
    # Deliberately spoiled messages, made up for this test.
    bad = [good.replace('"', "'"), good + " trailing", good + good, f"{good},{good}", f"[{good}]", good[:-1], "7", ""]
    rows = decoder(feed_of(spark, [good, *bad])).orderBy("msg_offset").collect()
    assert str(rows[0][field]) == "7" and rows[0]["timestamp"]
    assert all(r[field] is None and r["timestamp"] is None for r in rows[1:])


def test_field_types_are_those_of_the_field_itself(spark):
    nested = '{"vehicle_id": true, "timestamp": 5, "humidity": 40, "more": {"vehicle_id": "x", "timestamp": "y"}}'
    row = decode.decode_sensor(feed_of(spark, [nested])).first()
    assert (row["vehicle_id"], row["timestamp"], row["humidity"]) == (None, None, 40.0)


def test_panels_over_empty_feeds_are_empty(spark, data_root, scratch):
    for name in ("sensor_feed", "order_feed", "factory_feed", "routes"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    for panel in (queries.vehicle_status_feed, queries.readings_in_time_range, queries.inventory_levels, queries.peak_predicted_demand):
        assert panel(spark, scratch).collect() == []
    summary = queries.inventory_summary(spark, scratch).collect()
    assert [tuple(row) for row in summary] == [(0, None, None, None)]


def test_date_bound_is_taken_in_the_session_time_zone(spark):
    rows = spark.range(48).select(F.timestamp_seconds(F.lit(1772409600) + F.col("id") * 3600).alias("ts"))
    landed = rows.withColumn("event_date", F.to_date("ts"))
    start = dt.datetime.fromtimestamp(1772409600 + 5 * 3600)
    end = start + dt.timedelta(hours=30)
    assert sensors.time_range(landed, start, end).count() == sensors.time_range(rows, start, end).count() == 30


def test_a_first_arrival_months_behind_the_newest_is_kept(spark, scratch):
    value = '{"vehicle_id": 1}'
    for part, days in enumerate((0, -60, 0)):
        times = [NOON + dt.timedelta(days=days)] * 2
        records = feed_of(spark, [value] * 2, times).withColumn("msg_partition", F.lit(abs(days)))
        records.coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        stream = flows.drop_replays(spark.readStream.schema(records.schema).parquet(f"{scratch}/feed"))
        runs.await_all([stream.writeStream.format("parquet").option("path", f"{scratch}/out").option(
            "checkpointLocation", f"{scratch}/checkpoint").trigger(**runs.AVAILABLE_NOW).start()])
    assert spark.read.parquet(f"{scratch}/out").count() == 4


def test_a_failing_output_stops_the_others():
    class Query:
        def __init__(self, error=None):
            self.error, self.isActive, self.stopped = error, error is None, False

        def exception(self):
            return self.error

        def awaitTermination(self, seconds):
            return False

        def stop(self):
            self.isActive, self.stopped = False, True

    running = Query()
    with pytest.raises(ValueError):
        runs.await_all([running, Query(ValueError("second output"))])
    assert running.stopped
