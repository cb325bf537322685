"""Runnable streaming jobs over landed feed files.

Each job reads feed files as a stream from the earliest file, writes its
outputs with their own checkpoints under an output folder, and can be stopped
and started again on the same folder: file-source offsets, operator state
and sink logs live in the checkpoints, so a restart neither loses nor repeats
rows. ``trigger`` defaults to ``availableNow`` (process what has landed, then
stop); pass ``{"processingTime": "5 seconds"}`` to run continuously.
Foreach-batch sinks write each micro-batch to its own ``batch_id`` folder
with overwrite, so a batch replayed after a failure replaces itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.operators import encode, models, orders, panels, quarantine, sensors, stock
from frostline.operators.decode import FACTORY_COLUMNS, ORDER_COLUMNS, SENSOR_COLUMNS, decode_factory, \
    decode_orders, decode_sensor
from frostline.operators.ledger import LEDGER_ORDER
from frostline.plans import inputs
from frostline.plans.queries import (
    CONFIRMED_COLUMNS, CONFIRMED_SCHEMA, FLAGGED_SCHEMA, JOB_COLUMNS, fit_inventory_models, predict_changes)
from frostline.session import materialize, scratch_path
from frostline.sources.feeds import read_feed_stream, read_routes, table_path
from frostline.sources.tables import read_landed, with_event_date
from frostline.streaming import flows
from frostline.streaming.balances import CHANGE_SCHEMA, balance_changes, open_changes
from frostline.streaming.ledger_table import LedgerTable

AVAILABLE_NOW = {"availableNow": True}
STOCK_SCHEMA = "warehouse_id int, balance bigint, movements bigint, last_msg_time timestamp, last_ts timestamp"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, not in the executors' heap."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)  # a running stream keeps its own copy
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def await_all(queries: list) -> None:
    """Wait for every query; as soon as one fails, stop the others and raise its error."""
    while True:
        running = [q for q in queries if q.isActive]
        failed = [q for q in queries if q.exception() is not None]
        if failed:
            for q in running:
                q.stop()
            raise failed[0].exception()
        if not running:
            return
        running[0].awaitTermination(1)


def fan_out(rows: DataFrame, branches: dict, out: str, name: str, trigger: dict, kafka: dict | None = None,
            keyed: dict | None = None) -> None:
    """Run one stream into several outputs: each batch is read and decoded once.

    ``branches`` maps an output's name to a function from a batch to the rows of that
    output. They are written to ``out/<output>/batch_id=N``, by ``event_date`` where they
    have one, so a repeated batch replaces itself. Outputs for which ``kafka``
    ({"options": ..., "topics": {output: topic}}) names a topic go there instead, at least once.
    ``keyed`` maps a table's name to its key and such a function: each batch replaces the
    rows of the keys it holds, one folder a key, so keep keys few.
    """
    topics = (kafka or {}).get("topics", {})

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for output, make in branches.items():
                made = make(batch)
                if output in topics:
                    made.write.format("kafka").options(**kafka["options"]).option("topic", topics[output]).save()
                else:
                    by_day = ["event_date"] if "event_date" in made.columns else []
                    made.write.mode("overwrite").partitionBy(*by_day).parquet(f"{out}/{output}/batch_id={batch_id}")
            for table, (key, make) in (keyed or {}).items():
                make(batch).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(f"{out}/{table}")
        finally:
            batch.unpersist()

    await_all([rows.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out}/_checkpoints/{name}")
               .trigger(**trigger).start()])


def _batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All micro-batch outputs written under ``path/batch_id=N``; empty when there are none yet."""
    return read_landed(spark, path, f"{schema}, batch_id int")


# ------------------------------------------------------------------ sensor job

def stream_sensor_flags(spark: SparkSession, data_dir: str, out: str | None = None,
                        source: str | None = None, max_files: int | None = None,
                        trigger: dict = AVAILABLE_NOW, limits: sensors.Limits = sensors.Limits(),
                        feed: DataFrame | None = None, kafka: dict | None = None) -> DataFrame:
    """Decode and flag the sensor stream; land flagged readings and publish them as messages.

    ``feed`` may be a live stream (for example from ``read_topic``); by
    default the landed sensor files are streamed. ``kafka`` ({"options":
    ..., "topics": {"flagged_sensor_topic": name}}) publishes to Kafka
    instead of the message folder.
    """
    out = out or scratch_path(spark, "sensor_flags")
    if feed is None:
        feed = read_feed_stream(spark, source or table_path(data_dir, "sensor_feed"), max_files)
    fan_out(flows.flagged_stream(feed, limits), {
        "flagged_readings": lambda batch: with_event_date(batch.select(*JOB_COLUMNS)),
        "flagged_sensor_topic": lambda batch: encode.encode_flagged(batch).select("key", "value"),
    }, out, "flagged", trigger, kafka)
    return read_landed(spark, f"{out}/flagged_readings", FLAGGED_SCHEMA).select(*JOB_COLUMNS)


# ------------------------------------------------------------------ order job

def stream_order_confirmation(spark: SparkSession, data_dir: str, out: str | None = None,
                              source: str | None = None, max_files: int | None = None,
                              trigger: dict = AVAILABLE_NOW, feed: DataFrame | None = None,
                              kafka: dict | None = None) -> DataFrame:
    """Confirm orders continuously, fanning out to confirmed orders and to stock movements.

    The default delivery model is fitted once on the landed order table,
    then applied to the stream; routes are a static side table.
    """
    out = out or scratch_path(spark, "order_confirmation")
    routes = read_routes(spark, table_path(data_dir, "routes"))
    history = orders.delivery_features(inputs.routed_orders(spark, data_dir))
    scaler = models.fit_minmax(history)
    model = models.fit_reconstruction(models.minmax_scale(history, scaler))
    if feed is None:
        feed = read_feed_stream(spark, source or table_path(data_dir, "order_feed"), max_files)
    confirmed = flows.confirmed_stream(feed, routes, scaler, model)
    fan_out(confirmed, {
        "confirmed_orders": lambda batch: with_event_date(batch.select(*CONFIRMED_COLUMNS)),
        "confirmed_orders_topic": lambda batch: encode.encode_rows(batch, CONFIRMED_COLUMNS),
        "order_movements": lambda batch: with_event_date(stock.order_movements(batch)),
    }, out, "confirmed", trigger, kafka)
    return read_landed(spark, f"{out}/confirmed_orders", CONFIRMED_SCHEMA).select(*CONFIRMED_COLUMNS)


def live_order_panels(spark: SparkSession, data_dir: str, out: str | None = None, source: str | None = None,
                      max_files: int | None = None, trigger: dict = AVAILABLE_NOW, feed: DataFrame | None = None,
                      until: int | None = None) -> DataFrame:
    """Keep the order panels current while orders arrive, and tell what each showed when.

    Each batch lands its changes per second; ``panels.panels_at`` gives the values of any
    moment from them. ``until`` is that of :func:`frostline.operators.panels.panel_history`.
    """
    out = out or scratch_path(spark, "live_order_panels")
    if feed is None:
        feed = read_feed_stream(spark, source or table_path(data_dir, "order_feed"), max_files)
    routed = orders.attach_routes(decode_orders(flows.drop_replays(feed)), read_routes(spark, table_path(data_dir, "routes")))
    fan_out(orders.estimate_delivery(routed), {"order_panel_changes": panels.order_panel_changes}, out, "order_panels", trigger)
    return panels.panel_history(_batches(spark, f"{out}/order_panel_changes", panels.CHANGE_SCHEMA).drop("batch_id"), until)


# ------------------------------------------------------------------ stock ledger

def _feeds(spark: SparkSession, data_dir: str, feeds: tuple | None, factory_source: str | None, order_source: str | None,
           max_files: int | None, receipts_only: bool = False) -> list[DataFrame]:
    """The factory and order feeds as streams: the caller's own, or the landed files."""
    if feeds is not None:
        return list(feeds)
    found = [read_feed_stream(spark, factory_source or table_path(data_dir, "factory_feed"), max_files)]
    if not receipts_only:
        found.append(read_feed_stream(spark, order_source or table_path(data_dir, "order_feed"), max_files))
    return found


def run_ledger(spark: SparkSession, data_dir: str, out: str, factory_source: str | None = None, order_source: str | None = None,
               max_files: int | None = None, trigger: dict = AVAILABLE_NOW, feeds: tuple | None = None,
               kafka: dict | None = None) -> LedgerTable:
    """Keep the event-order ledger table under ``out`` up to date from both feeds and publish each balance change.

    A late movement corrects the rows after it, and each corrected balance is
    published again. ``feeds`` may give live (factory, order) streams; ``kafka``
    that names a topic for ``inventory_updates_topic`` publishes to Kafka (at least once).
    """
    found = _feeds(spark, data_dir, feeds, factory_source, order_source, max_files)
    table = LedgerTable(spark, f"{out}/stock", LEDGER_ORDER)
    topic = (kafka or {}).get("topics", {}).get("inventory_updates_topic")

    def sink(batch: DataFrame, batch_id: int) -> None:
        changed = table.update(batch, batch_id)
        if changed is None:
            return
        messages = encode.encode_inventory_updates(changed).select("key", "value")
        if topic:
            messages.write.format("kafka").options(**kafka["options"]).option("topic", topic).save()
        else:
            messages.write.mode("overwrite").parquet(f"{out}/inventory_updates_topic/batch_id={batch_id}")

    await_all([flows.movement_stream(*found).writeStream.foreachBatch(sink)
               .option("checkpointLocation", f"{out}/_checkpoints/ledger").trigger(**trigger).start()])
    return table


def _last_changes(changes: DataFrame) -> DataFrame:
    """One row per warehouse: its balance, the number of its movements and the times of the last one."""
    last = F.max_by(F.struct(F.col("quantity").alias("balance"), "movements", F.col("msg_time").alias("last_msg_time"),
                             F.col("ts").alias("last_ts")), "movements").alias("last")
    return changes.groupBy("warehouse_id").agg(last).select("warehouse_id", "last.*")


def run_balances(spark: SparkSession, data_dir: str, out: str, factory_source: str | None = None, order_source: str | None = None,
                 max_files: int | None = None, trigger: dict = AVAILABLE_NOW, feeds: tuple | None = None, kafka: dict | None = None,
                 receipts_only: bool = False, lateness: str = "10 minutes", period: int = 3600,
                 topic_name: str = "inventory_updates_topic", encode_changes=encode.encode_inventory_updates,
                 more: dict | None = None) -> DataFrame:
    """Keep warehouse balances in the stream's state, in order of arrival; return the changes still to come.

    A movement is applied once both feeds have passed its slot of ``period`` seconds by
    ``lateness``; then its balance is landed, published and put into the table of current
    stock. Give a live stream a short period. ``more`` adds outputs, as the branches of
    :func:`fan_out`. Returned are the movements that still wait,
    with the balances they will get if nothing comes between.
    """
    found = [feed.withWatermark("msg_time", lateness) for feed in
             _feeds(spark, data_dir, feeds, factory_source, order_source, max_files, receipts_only)]
    with state_on_disk(spark):  # keyed state with timers needs it
        fan_out(balance_changes(flows.movement_stream(*found), period), {
            "balances": lambda batch: batch,
            topic_name: lambda batch: encode_changes(batch).select("key", "value"),
            **(more or {}),
        }, out, "balances", trigger, kafka, keyed={"current_stock": ("warehouse_id", _last_changes)})
        return materialize(open_changes(spark, f"{out}/_checkpoints/balances"))


def _every_change(spark: SparkSession, data_dir: str, out: str, **options) -> DataFrame:
    waiting = run_balances(spark, data_dir, out, **options)
    return _batches(spark, f"{out}/balances", CHANGE_SCHEMA).drop("batch_id").unionByName(waiting)


def stream_stock_ledger(spark: SparkSession, data_dir: str, out: str | None = None, **options) -> DataFrame:
    """Warehouse balances kept continuously from both feeds, in arrival order, across restarts.

    ``options`` are those of :func:`run_balances`.
    """
    changes = _every_change(spark, data_dir, out or scratch_path(spark, "stock_ledger_stream"), **options)
    return changes.select("warehouse_id", "vaccine_id", "kind", "slot", "msg_partition", "msg_offset", "msg_time",
                          "ts", "delta", "quantity", "skipped")


def stream_running_receipts(spark: SparkSession, data_dir: str, out: str | None = None, **options) -> DataFrame:
    """Running units received per warehouse from the factory stream, kept across restarts.

    Receipts never meet the zero-stock rule, so these are the balances of receipts alone.
    """
    changes = _every_change(spark, data_dir, out or scratch_path(spark, "running_receipts_stream"), receipts_only=True, **options)
    return changes.select("warehouse_id", "vaccine_id", "slot", "msg_partition", "msg_offset", "msg_time", "ts",
                          "delta", "quantity")


def stream_inventory_predictions(spark: SparkSession, data_dir: str, out: str | None = None, history: DataFrame | None = None,
                                 **options) -> DataFrame:
    """Score every stock change for anomaly and next-day demand as it arrives.

    The models are fitted beforehand on ``history``, a ledger (by default that of the
    landed feeds), and never again. The days that a forecast looks back on come from the
    stream's own state, so forecasts go on however long ago the models were fitted.
    """
    fitted = fit_inventory_models(history if history is not None else inputs.ledger_rows(spark, data_dir))
    changes = _every_change(spark, data_dir, out or scratch_path(spark, "inventory_predictions_stream"),
                            topic_name="inventory_predictions_topic",
                            encode_changes=lambda rows: encode.encode_predictions(predict_changes(rows, fitted)), **options)
    return predict_changes(changes, fitted).select(
        "warehouse_id", "vaccine_id", "kind", "slot", "msg_partition", "msg_offset", "msg_time", "ts", "quantity",
        "anomaly_score", "predicted_demand")


def live_stock_panels(spark: SparkSession, data_dir: str, out: str | None = None, history: DataFrame | None = None,
                      until: int | None = None, **options) -> DataFrame:
    """Keep the inventory level and predicted demand panels current, and tell what each showed when.

    Each batch lands its highest values; ``panels.peaks_at`` gives the panels of any moment from
    them. ``history`` is that of :func:`stream_inventory_predictions`, ``until`` that of
    :func:`frostline.operators.panels.peak_history`.
    """
    out = out or scratch_path(spark, "live_stock_panels")
    fitted = fit_inventory_models(history if history is not None else inputs.ledger_rows(spark, data_dir))
    peaks = lambda changes: panels.stock_panel_peaks(predict_changes(changes, fitted))
    waiting = run_balances(spark, data_dir, out, more={"stock_panel_peaks": peaks}, **options)
    landed = _batches(spark, f"{out}/stock_panel_peaks", panels.PEAK_SCHEMA).drop("batch_id")
    return panels.peak_history(landed.unionByName(peaks(waiting)), until)


def current_stock_upsert(spark: SparkSession, data_dir: str, out: str | None = None, **options) -> DataFrame:
    """The keyed current-stock table (one row per warehouse) after the stream.

    Each batch replaces the rows of the warehouses it changed, so a repeated batch changes nothing.
    """
    out = out or scratch_path(spark, "current_stock")
    waiting = _last_changes(run_balances(spark, data_dir, out, **options))
    table = read_landed(spark, f"{out}/current_stock", STOCK_SCHEMA).select(*waiting.columns)
    row = F.max_by(F.struct(*waiting.columns), "movements").alias("row")
    return table.unionByName(waiting).groupBy(F.col("warehouse_id").alias("w")).agg(row).select("row.*")


# ------------------------------------------------------------------ vehicle status

def vehicle_status_upsert(spark: SparkSession, data_dir: str, out: str | None = None,
                          source: str | None = None, max_files: int | None = None,
                          trigger: dict = AVAILABLE_NOW) -> DataFrame:
    """Keyed table of each vehicle's latest reading; late readings never overwrite newer ones.

    The stream's state holds the latest reading of each vehicle, and every batch writes the
    table anew: it has one row per vehicle, whatever the readings. Replays change no maximum.
    """
    out = out or scratch_path(spark, "vehicle_status")
    schema = ("vehicle_id string, ts timestamp, temperature double, humidity double, radiation double, speed double, "
              "latitude double, longitude double, violation_flag boolean")
    columns = [field.split()[0] for field in schema.split(", ")[1:]]
    feed = read_feed_stream(spark, source or table_path(data_dir, "sensor_feed"), max_files)
    flagged = sensors.flag_violations(decode_sensor(feed)).filter(F.col("vehicle_id").isNotNull() & F.col("ts").isNotNull())
    latest = flagged.groupBy("vehicle_id").agg(F.max_by(
        F.struct(*columns), F.struct("ts", "msg_time", "msg_partition", "msg_offset")).alias("last")).select("vehicle_id", "last.*")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/vehicle_status")

    await_all([latest.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out}/_checkpoints/status")
               .outputMode("complete").trigger(**trigger).start()])
    return read_landed(spark, f"{out}/vehicle_status", schema)


# ------------------------------------------------------------------ windows and retries

def stream_violation_counts_watermarked(spark: SparkSession, data_dir: str, out: str | None = None,
                                        source: str | None = None, max_files: int | None = None,
                                        lateness: str = "10 minutes", trigger: dict = AVAILABLE_NOW) -> DataFrame:
    """Per-vehicle one-minute window counts on the stream, final once ``lateness`` has passed.

    Each micro-batch lands the windows it changed, and the result is the last
    count of each, so windows still open when the input ends are reported too
    and go on counting after a restart.
    """
    out = out or scratch_path(spark, "violation_windows")
    feed = read_feed_stream(spark, source or table_path(data_dir, "sensor_feed"), max_files)
    counts = flows.windowed_violation_counts(decode_sensor(feed), lateness)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/windows/batch_id={batch_id}")

    await_all([counts.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out}/_checkpoints/windows")
               .outputMode("update").trigger(**trigger).start()])
    log = _batches(spark, f"{out}/windows", "vehicle_id string, window_start timestamp, window_end timestamp, "
                   "readings bigint, violations bigint")
    last = F.max_by(F.struct("readings", "violations"), "batch_id").alias("last")
    return log.groupBy("vehicle_id", "window_start", "window_end").agg(last).select(
        "vehicle_id", "window_start", "window_end", "last.readings", "last.violations")


def stream_sensor_dedupe(spark: SparkSession, data_dir: str, out: str | None = None,
                         source: str | None = None, max_files: int | None = None,
                         trigger: dict = AVAILABLE_NOW) -> DataFrame:
    """Pass each distinct keyed sensor message once, at its first arrival."""
    out = out or scratch_path(spark, "sensor_dedupe")
    feed = read_feed_stream(spark, source or table_path(data_dir, "sensor_feed"), max_files)
    changes = flows.first_message_changes(feed)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/changes/batch_id={batch_id}")

    with state_on_disk(spark):  # it holds every message there has been
        await_all([changes.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out}/_checkpoints/changes")
                   .outputMode("update").trigger(**trigger).start()])
    log = _batches(spark, f"{out}/changes", "msg_key binary, digest string, msg_offset bigint, "
                   "msg_partition int, value binary, msg_time timestamp")
    first = F.struct("msg_time", "msg_partition", "msg_offset", "value")
    return (log.repartition("msg_key", "digest").groupBy("msg_key", "digest").agg(F.min(first).alias("r"))
            .select("r.msg_offset", "r.msg_partition", "msg_key", "r.value", "r.msg_time"))


# ------------------------------------------------------------------ feed landing

def feed_landing(spark: SparkSession, data_dir: str, out: str | None = None, sources: dict | None = None,
                 max_files: int | None = None, trigger: dict = AVAILABLE_NOW) -> DataFrame:
    """Land the decoded feeds by event date and their rejected records in a quarantine table."""
    out = out or scratch_path(spark, "feed_landing")
    sources = sources or {}
    routes = read_routes(spark, table_path(data_dir, "routes"))
    specs = {
        "sensor": (decode_sensor, SENSOR_COLUMNS, quarantine.sensor_checks),
        "order": (decode_orders, ORDER_COLUMNS, quarantine.order_checks),
        "factory": (decode_factory, FACTORY_COLUMNS, quarantine.factory_checks),
    }
    started = []
    for feed_name, (decoder, columns, checks) in specs.items():
        path = sources.get(feed_name) or table_path(data_dir, f"{feed_name}_feed")
        decoded = decoder(flows.drop_replays(read_feed_stream(spark, path, max_files)), keep_value=True)
        if feed_name == "order":
            decoded = orders.attach_routes(decoded, routes)
        judged = quarantine.with_reason(decoded, checks())

        def sink(batch: DataFrame, batch_id: int, feed_name=feed_name, columns=columns) -> None:
            batch = batch.persist()
            good = with_event_date(batch.filter(F.col("reason").isNull()).select(*columns))
            good.write.mode("overwrite").partitionBy("event_date") \
                .parquet(f"{out}/landed_{feed_name}/batch_id={batch_id}")
            bad = batch.filter(F.col("reason").isNotNull()).select(
                F.lit(feed_name).alias("feed"), *quarantine.QUARANTINE_COLUMNS,
                F.to_date("msg_time").alias("event_date"))
            bad.write.mode("overwrite").partitionBy("event_date") \
                .parquet(f"{out}/quarantine_{feed_name}/batch_id={batch_id}")
            batch.unpersist()

        started.append(judged.writeStream.foreachBatch(sink)
                       .option("checkpointLocation", f"{out}/_checkpoints/{feed_name}")
                       .trigger(**trigger).start())
    await_all(started)
    counts = [_batches(spark, f"{out}/{folder}_{feed_name}", "msg_offset bigint, event_date date").groupBy("event_date").agg(
        F.count("*").alias("rows")).select(F.lit(feed_name).alias("feed"), "event_date", F.lit(status).alias("status"), "rows")
        for feed_name in specs for status, folder in (("landed", "landed"), ("quarantined", "quarantine"))]
    return reduce(DataFrame.unionByName, counts)
