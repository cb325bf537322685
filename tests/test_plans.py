"""Physical plans: broadcast lookups, partition pruning, JVM-side expressions, one-scan splits."""

from __future__ import annotations

import contextlib
import datetime as dt
import inspect
import io

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from frostline.functions.schemas import FEED_SCHEMA
from frostline.operators import decode, quarantine, stock
from frostline.plans import inputs, queries
from frostline.sources.feeds import distinct_records
from frostline.sources.tables import read_table, with_event_date, write_table
from frostline.streaming import flows


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_route_lookup_is_a_broadcast_join(spark, data_root):
    plan = plan_text(queries.attach_routes(spark, f"{data_root}/sf0.01"))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan


def test_scans_read_only_needed_columns(spark, data_root):
    plan = plan_text(queries.total_orders(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<msg_offset:bigint,msg_partition:int>" in plan


def test_event_date_filter_prunes_partitions(spark, data_root, scratch):
    path = f"{scratch}/flagged"
    write_table(with_event_date(queries.flag_violations(spark, f"{data_root}/sf0.001")), path, mode="overwrite")
    df = read_table(spark, path, start=dt.date(2026, 3, 5), end=dt.date(2026, 3, 6))
    plan = plan_text(df)
    assert "PartitionFilters" in plan and "event_date" in plan
    assert {r.event_date for r in df.select("event_date").distinct().collect()} <= {dt.date(2026, 3, 5),
                                                                                       dt.date(2026, 3, 6)}


def test_time_range_prunes_event_dates(spark, data_root, scratch):
    from frostline.operators import sensors
    path = f"{scratch}/flagged"
    write_table(with_event_date(queries.flag_violations(spark, f"{data_root}/sf0.001")), path, mode="overwrite")
    start, end = dt.datetime(2026, 3, 5, 22), dt.datetime(2026, 3, 6, 2)
    df = sensors.time_range(spark.read.parquet(path), start, end)
    plan = plan_text(df)
    assert "PartitionFilters" in plan and "event_date" in plan.split("PartitionFilters")[1].split("\n")[0]
    assert all(start <= r.ts < end for r in df.collect())


def test_no_row_at_a_time_python_udf(spark, data_root):
    d = f"{data_root}/sf0.001"
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if fn.__module__ != queries.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] != ["spark", "data_dir"]:
            continue
        assert "BatchEvalPython" not in plan_text(fn(spark, d)), name


def test_factory_lines_double_rows_and_keep_units(spark, data_root):
    updates = inputs.factory_updates(spark, f"{data_root}/odd")
    lines = stock.factory_movements(updates)
    assert lines.count() == 2 * updates.count()
    units = updates.agg(F.sum(F.coalesce("quantity_id_1", F.lit(0)) + F.coalesce("quantity_id_2", F.lit(0)))).first()[0]
    assert lines.agg(F.sum("delta")).first()[0] == units
    # Both lines come from one pass over the updates, not a union of two scans.
    plan = plan_text(lines)
    assert sum(1 for line in plan.splitlines() if line.startswith("(") and "Scan parquet" in line) == 1


def test_replay_dedupe_keeps_only_used_fields(spark, data_root):
    plan = plan_text(queries.violations_by_vehicle_day(spark, f"{data_root}/sf0.01"))
    blocks = [b for b in plan.split("\n\n") if b.lstrip().startswith("(") and "Exchange" in b.split("\n")[0]
              and "hashpartitioning(msg_partition" in b]
    assert blocks
    # Speed, coordinates and the raw message never reach the de-duplication shuffle.
    for b in blocks:
        inputs_line = next(line for line in b.splitlines() if line.startswith("Input"))
        assert "speed" not in inputs_line and "latitude" not in inputs_line and "_raw" not in inputs_line


def test_file_of_one_row_group_is_decoded_by_every_task(spark, scratch):
    from frostline.sources.feeds import spread
    path = f"{scratch}/feed.parquet"
    pq.write_table(pa.table({"value": [str(i) * 50 for i in range(200_000)]}), path, compression="none", row_group_size=200_000)
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8m")
    try:
        df = spark.read.parquet(path)
        busy = lambda rows: rows.select(F.spark_partition_id()).distinct().count()
        assert df.rdd.getNumPartitions() > 2 and busy(df) == 1  # several splits, one of them with rows
        assert busy(spread(df)) == spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)


def nodes(df) -> list[str]:
    """The physical plan's nodes, from the result down to the scan."""
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def landed(spark, scratch):
    """A landed feed of one made-up record, read from its file."""
    path = f"{scratch}/feed"
    spark.createDataFrame([(1, 0, b"7", b"{}", dt.datetime(2026, 3, 2))], FEED_SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def test_copies_are_removed_without_sorting_input_splits(spark, scratch):
    feed = landed(spark, scratch)
    for once in (distinct_records(feed), flows.first_message_changes(feed)):
        plan = nodes(once)
        moved = next(i for i, node in enumerate(plan) if "Exchange hashpartitioning" in node)
        assert any("Sort" in node for node in plan[:moved]) and not any("Sort" in node for node in plan[moved:])


def test_filters_do_not_parse_messages_again(spark, scratch):
    feed = landed(spark, scratch)
    for rows in (quarantine.sensor_quarantine(decode.decode_sensor(feed, keep_value=True)), flows.movement_stream(feed, feed)):
        filters = [node for node in nodes(rows) if "Filter" in node]
        assert filters and not any("from_json" in node for node in filters)
