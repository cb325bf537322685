"""Named batch queries over a data folder of landed tables.

Each function takes ``(spark, data_dir)`` plus optional parameters and
returns a DataFrame with the documented columns. They compose the operators
the way the streaming jobs do, over whole tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.operators import completeness, dedupe, encode, lag, models, orders, quarantine, sensors, stock
from frostline.operators.decode import FACTORY_COLUMNS, ORDER_COLUMNS, SENSOR_COLUMNS, decode_factory, \
    decode_orders, decode_sensor
from frostline.plans import inputs
from frostline.session import materialize, scratch_path
from frostline.sources.feeds import FEED_SCHEMA, distinct_records, read_feed, table_path

FLAGGED_SCHEMA = ("msg_partition int, msg_offset bigint, vehicle_id string, temperature double, humidity double, radiation double, "
                  "speed double, latitude double, longitude double, timestamp string, ts timestamp, violation_flag boolean")
CONFIRMED_SCHEMA = ("msg_partition int, msg_offset bigint, hospital_id int, vaccine_id int, quantity int, timestamp string, "
                    "expected_delivery string, ts timestamp, transit_hours int, estimated_delivery string, delivery_anomaly double")
JOB_COLUMNS = [field.split()[0] for field in FLAGGED_SCHEMA.split(", ")]
CONFIRMED_COLUMNS = [field.split()[0] for field in CONFIRMED_SCHEMA.split(", ")]
LEDGER_COLUMNS = ["warehouse_id", "vaccine_id", "kind", "slot", "msg_partition", "msg_offset", "ts",
                  "timestamp", "delta", "quantity", "skipped"]


def _or_latest(df: DataFrame, as_of: dt.datetime | None) -> dt.datetime | None:
    return as_of if as_of is not None else sensors.latest_time(df)


# ------------------------------------------------------------------ decoding and hygiene

def decode_sensor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor records decoded into typed readings, one row per distinct record."""
    return inputs.sensor_readings(spark, data_dir).select(*SENSOR_COLUMNS)


def decode_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order records decoded into typed orders (warehouse = vaccine), one row per distinct record."""
    return inputs.hospital_orders(spark, data_dir).select(*ORDER_COLUMNS)


def decode_factory_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factory records decoded into two-line shipments, one row per distinct record."""
    return inputs.factory_updates(spark, data_dir).select(*FACTORY_COLUMNS)


def sensor_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor records that cannot serve as a reading, with the first failing reason and raw value."""
    feed = read_feed(spark, table_path(data_dir, "sensor_feed"))
    # Replayed copies fail alike, so only the failing records reach the shuffle.
    return distinct_records(quarantine.sensor_quarantine(decode_sensor(feed, keep_value=True)))


def order_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order records that cannot be confirmed or moved in stock, with the first failing reason."""
    decoded = decode_orders(read_feed(spark, table_path(data_dir, "order_feed")), keep_value=True)
    return distinct_records(quarantine.order_quarantine(orders.attach_routes(decoded, inputs.routes(spark, data_dir))))


def factory_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factory records with a line that cannot enter the ledger, with the first failing reason."""
    feed = read_feed(spark, table_path(data_dir, "factory_feed"))
    return distinct_records(quarantine.factory_quarantine(decode_factory(feed, keep_value=True)))


def sensor_replay_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed sensor feed with replayed copies removed: each broker record once."""
    return distinct_records(read_feed(spark, table_path(data_dir, "sensor_feed"))).select(
        *[f.name for f in FEED_SCHEMA.fields])


def order_retry_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital orders with producer retries collapsed to their first arrival, with the copy count."""
    return dedupe.first_arrivals(distinct_records(read_feed(spark, table_path(data_dir, "order_feed"))))


def feed_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and arrival day: records, missing times, late and early arrivals, largest lag."""
    parts = []
    for feed, decoder in (("sensor", decode_sensor), ("order", decode_orders), ("factory", decode_factory)):
        decoded = distinct_records(decoder(read_feed(spark, table_path(data_dir, f"{feed}_feed")))
                                   .select("msg_partition", "msg_offset", "msg_time", "ts"))
        parts.append(lag.arrival_lag(decoded, feed))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def topic_completeness_audit(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Landed, distinct and missing records per feed and partition; the gaps are written to ``out``, one folder per feed."""
    out = out or scratch_path(spark, "missing_offsets")
    found = []
    for name in ("sensor", "order", "factory"):
        feed = spark.read.parquet(table_path(data_dir, f"{name}_feed")).select("msg_partition", "msg_offset")
        steps = materialize(completeness.offset_steps(feed))
        completeness.offset_gaps(steps).write.parquet(f"{out}/feed={name}")
        found.append(completeness.completeness(steps).select(F.lit(name).alias("feed"), "*"))
    return reduce(DataFrame.unionByName, found)


# ------------------------------------------------------------------ sensors

def sensor_violation_rows(spark: SparkSession, data_dir: str,
                          limits: sensors.Limits = sensors.Limits()) -> DataFrame:
    """Every distinct sensor record decoded and flagged (the flagged-sensor stream's rows)."""
    return inputs.flagged_readings(spark, data_dir, limits).select(*JOB_COLUMNS)


def flag_violations(spark: SparkSession, data_dir: str, limits: sensors.Limits = sensors.Limits()) -> DataFrame:
    """Decoded readings with the cold-chain violation flag."""
    return inputs.flagged_readings(spark, data_dir, limits).select(
        "msg_partition", "msg_offset", "vehicle_id", "temperature", "humidity", "radiation", "ts",
        "violation_flag")


def violation_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """RED/GREEN status and WARNING/NORMAL display text per reading."""
    return sensors.violation_status(inputs.flagged_readings(spark, data_dir)).select(
        "msg_partition", "msg_offset", "vehicle_id", "violation_status", "display")


def vehicle_status_feed(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                        lookback: dt.timedelta = dt.timedelta(seconds=7)) -> DataFrame:
    """The vehicle status panel: every reading of the last seconds, oldest first."""
    as_of = as_of if as_of is not None else inputs.latest_sensor_time(spark, data_dir)
    recent = inputs.flagged_readings_between(spark, data_dir, as_of - lookback)
    return sensors.vehicle_status(recent, as_of, lookback)


def readings_in_time_range(spark: SparkSession, data_dir: str, start: dt.datetime | None = None,
                           end: dt.datetime | None = None) -> DataFrame:
    """Flagged readings inside a dashboard time range (default: the six hours before the latest)."""
    end = end if end is not None else inputs.latest_sensor_time(spark, data_dir)
    start = start if start is not None else end - dt.timedelta(hours=6)
    flagged = inputs.flagged_readings_between(spark, data_dir, start, end)
    return sensors.time_range(flagged, start, end).select(
        "msg_partition", "msg_offset", "vehicle_id", "ts", "temperature", "violation_flag")


def violations_by_vehicle_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, violations and violation share per vehicle and UTC day."""
    return sensors.violations_by_vehicle_day(inputs.flagged_readings(spark, data_dir))


def violation_counts_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and violations per vehicle in one-minute event-time windows."""
    return sensors.violation_counts_per_minute(inputs.flagged_readings(spark, data_dir))


def vehicle_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's runs of consecutive violating readings, with start, end and temperature extremes."""
    return sensors.vehicle_excursions(inputs.flagged_readings(spark, data_dir))


def latest_vehicle_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's latest reading, position and flag."""
    return sensors.latest_vehicle_reading(inputs.flagged_readings(spark, data_dir))


def sensor_stats_by_vehicle_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily temperature, humidity and radiation summary per vehicle."""
    return sensors.sensor_stats_by_vehicle_day(inputs.sensor_readings(spark, data_dir))


def approx_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median, 95th and 99th percentile temperature per vehicle."""
    return sensors.approx_temperature_percentiles(inputs.sensor_readings(spark, data_dir))


def approx_active_vehicles_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and an estimated count of distinct reporting vehicles per hour."""
    return sensors.approx_active_vehicles_per_hour(inputs.sensor_readings(spark, data_dir))


def encode_flagged_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flagged reading as a keyed JSON message for the flagged-sensor topic."""
    return encode.encode_flagged(inputs.flagged_readings(spark, data_dir)).select(
        "msg_partition", "msg_offset", "key", "value")


# ------------------------------------------------------------------ orders

def attach_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded orders with the transit hours of their warehouse-to-hospital route."""
    return inputs.routed_orders(spark, data_dir).select(
        "msg_partition", "msg_offset", "hospital_id", "vaccine_id", "quantity", "ts", "transit_hours")


def estimate_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with estimated delivery time and slack against the promise."""
    return inputs.estimated_orders(spark, data_dir).select(
        "msg_partition", "msg_offset", "hospital_id", "vaccine_id", "ts", "transit_hours", "estimated_ts",
        "estimated_delivery", "expected_ts", "slack_s")


def delivery_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four delivery-model features of each order."""
    return orders.delivery_features(inputs.routed_orders(spark, data_dir)).select(
        "msg_partition", "msg_offset", "features")


def orders_without_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that get no estimate because their route is missing, per hospital and vaccine."""
    return orders.orders_without_route(inputs.routed_orders(spark, data_dir))


def total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The total-orders panel: distinct order records."""
    return orders.total_orders(distinct_records(
        read_feed(spark, table_path(data_dir, "order_feed")).select("msg_partition", "msg_offset")))


def delayed_orders_slack(spark: SparkSession, data_dir: str,
                         threshold_s: int = orders.SLACK_THRESHOLD_S) -> DataFrame:
    """The delayed-orders panel: orders promised more than 44 hours after their estimate."""
    return orders.delayed_orders(inputs.estimated_orders(spark, data_dir), threshold_s)


def late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders estimated to arrive after their promised time."""
    return orders.late_orders(inputs.estimated_orders(spark, data_dir))


def ongoing_orders(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The ongoing-orders panel: orders still on their way at a moment (default: the latest order)."""
    est = inputs.estimated_orders(spark, data_dir)
    return orders.ongoing_orders(est, _or_latest(est, as_of))


def units_by_vaccine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The units-ordered chart: units and orders per vaccine."""
    return orders.units_by_vaccine(inputs.hospital_orders(spark, data_dir))


def orders_by_hospital_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units, vaccines and largest order per hospital and UTC day."""
    return orders.orders_by_hospital_day(inputs.hospital_orders(spark, data_dir))


def hospital_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hospital: orders, routed orders, transit times, slack-rule and late counts."""
    return orders.hospital_delivery_performance(inputs.estimated_orders(spark, data_dir))


def order_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order as a stock deduction at the warehouse holding its vaccine."""
    return stock.order_movements(inputs.hospital_orders(spark, data_dir)).select(
        "warehouse_id", "vaccine_id", "kind", "slot", "delta", "ts", "msg_partition", "msg_offset")


# ------------------------------------------------------------------ delivery models

def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    # Read once to fit the scaler, once for the model and once to score.
    return materialize(orders.delivery_features(inputs.routed_orders(spark, data_dir)))


def minmax_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max statistics of the four delivery features over all orders."""
    return models.fit_minmax(_features(spark, data_dir)).to_frame(spark)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's delivery features and their min-max scaled values."""
    feats = _features(spark, data_dir)
    return models.minmax_scale(feats, models.fit_minmax(feats)).select(
        "msg_partition", "msg_offset", "features", "scaled")


def _scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = _features(spark, data_dir)
    return models.minmax_scale(feats, models.fit_minmax(feats))


def delivery_anomaly_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default delivery anomaly model: feature means and first principal direction."""
    return models.fit_reconstruction(_scaled(spark, data_dir)).to_frame(spark)


def delivery_anomaly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed, estimated orders with scaled features and the default delivery anomaly score."""
    est = orders.estimate_delivery(_features(spark, data_dir))
    scaled = models.minmax_scale(est, models.fit_minmax(est))
    return models.score_deliveries(scaled, models.fit_reconstruction(scaled))


def delivery_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's delivery anomaly score (mean absolute reconstruction error)."""
    return delivery_anomaly_rows(spark, data_dir).select("msg_partition", "msg_offset", "delivery_anomaly")


def delivery_scores_with_caller_model(spark: SparkSession, data_dir: str, model=models.mean_of_features) -> DataFrame:
    """Each order's delivery anomaly score from a trained model that the caller supplies."""
    return models.score_deliveries_with(_scaled(spark, data_dir), model).select("msg_partition", "msg_offset", "delivery_anomaly")


def order_confirmation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct order confirmed with its estimate and delivery anomaly score."""
    return delivery_anomaly_rows(spark, data_dir).select(*CONFIRMED_COLUMNS)


def top_delivery_anomalies(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k highest delivery anomaly scores (a top-k report: the limit is the feature)."""
    scored = delivery_anomaly_rows(spark, data_dir).filter(F.col("delivery_anomaly").isNotNull())
    top = scored.orderBy(F.col("delivery_anomaly").desc(), "msg_partition", "msg_offset").limit(k)
    # At most k rows remain, so ranking them in one partition is cheap.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("delivery_anomaly").desc(), "msg_partition", "msg_offset")))
    return ranked.select("rank", "msg_partition", "msg_offset", "hospital_id", "vaccine_id", "quantity",
                         "transit_hours", "delivery_anomaly")


# ------------------------------------------------------------------ stock

def factory_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each factory update as two receipt movements."""
    return stock.factory_movements(inputs.factory_updates(spark, data_dir)).select(
        "warehouse_id", "vaccine_id", "kind", "slot", "delta", "ts", "msg_partition", "msg_offset")


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts and order deductions merged into one movement feed for the ledger."""
    return inputs.movements(spark, data_dir).select(
        "warehouse_id", "vaccine_id", "kind", "slot", "delta", "ts", "msg_partition", "msg_offset")


def running_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running units received per warehouse after each receipt."""
    return stock.running_receipts(inputs.movements(spark, data_dir)).select(
        "warehouse_id", "vaccine_id", "slot", "msg_partition", "msg_offset", "ts", "delta", "quantity")


def stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock ledger: balance after every movement, with orders skipped at zero stock."""
    return inputs.ledger_rows(spark, data_dir).select(*LEDGER_COLUMNS)


def skipped_orders_at_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders the ledger skipped because their warehouse held exactly zero stock."""
    return stock.skipped_orders(inputs.ledger_rows(spark, data_dir), inputs.hospital_orders(spark, data_dir)) \
        .select("warehouse_id", "vaccine_id", "hospital_id", "msg_partition", "msg_offset", "ts", "quantity")


def skipped_orders_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which hospitals lost orders to zero stock, per vaccine."""
    skipped = stock.skipped_orders(inputs.ledger_rows(spark, data_dir), inputs.hospital_orders(spark, data_dir))
    return stock.skipped_orders_by_hospital(skipped)


def warehouse_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per warehouse: orders, skipped orders, units requested and shipped, and the shipped share."""
    return stock.warehouse_fill_rate(inputs.ledger_rows(spark, data_dir))


def final_stock_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing balance, receipt and order totals per warehouse."""
    return stock.final_stock_balances(inputs.ledger_rows(spark, data_dir))


def inventory_levels(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                     lookback: dt.timedelta = dt.timedelta(seconds=20)) -> DataFrame:
    """The inventory panel: highest recent balance per warehouse."""
    rows = inputs.ledger_rows(spark, data_dir)
    return stock.inventory_levels(rows, _or_latest(rows, as_of), lookback)


def inventory_summary(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                      lookback: dt.timedelta = dt.timedelta(seconds=20)) -> DataFrame:
    """The inventory legend: count, min, max and mean of the inventory levels."""
    return stock.inventory_summary(inventory_levels(spark, data_dir, as_of, lookback))


def stockout_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each warehouse's stockout periods, with duration and skipped orders."""
    return stock.stockout_intervals(inputs.ledger_rows(spark, data_dir))


def daily_stock_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per warehouse and day: received, requested, shipped and closing balance."""
    return stock.daily_stock_position(inputs.ledger_rows(spark, data_dir))


def hourly_stock_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per warehouse and UTC hour: received, requested, shipped and closing balance (empty hours carried)."""
    return stock.stock_position(inputs.ledger_rows(spark, data_dir), "1 hour")


def stock_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances kept live against the event-order ledger at each day's end, with the late movements between them."""
    return stock.reconcile_live_stock(materialize(inputs.movements(spark, data_dir)))


def factory_output_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units and distinct batches per factory, vaccine and day."""
    return stock.factory_output_daily(inputs.factory_updates(spark, data_dir))


def encode_inventory_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ledger row as the JSON message of the inventory-updates topic."""
    return encode.encode_inventory_updates(inputs.ledger_rows(spark, data_dir)).select(
        "kind", "msg_partition", "msg_offset", "slot", "key", "value")


# ------------------------------------------------------------------ inventory models

def inventory_anomaly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows scored with the default inventory anomaly model, fitted once on the whole ledger."""
    rows = inputs.ledger_rows(spark, data_dir)
    return models.score_inventory(rows, models.fit_balance_model(rows))


def inventory_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ledger row's inventory anomaly score from the default model."""
    return inventory_anomaly_rows(spark, data_dir).select(
        "warehouse_id", "kind", "slot", "msg_partition", "msg_offset", "ts", "quantity", "anomaly_score")


def anomaly_count(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """The inventory-anomalies panel: ledger rows whose score reaches the threshold."""
    return models.anomaly_count(inventory_anomaly_rows(spark, data_dir), threshold)


def demand_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day feature windows per warehouse and day, with the next day's demand."""
    return models.demand_windows(stock.daily_stock_position(inputs.ledger_rows(spark, data_dir)))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day demand forecast per window, from a model fitted on earlier windows only."""
    return models.forecast_demand(demand_windows(spark, data_dir))


@dataclass(frozen=True)
class InventoryModels:
    """Models fitted on a ledger, and each warehouse's demand window by the day it is used on."""
    balance: models.BalanceModel
    forecaster: models.RidgeModel | None
    windows: DataFrame


def fit_inventory_models(ledger_rows: DataFrame) -> InventoryModels:
    """Fit the anomaly and forecast models once over a whole ledger."""
    windows = materialize(models.demand_windows(stock.daily_stock_position(ledger_rows)))
    return InventoryModels(models.fit_balance_model(ledger_rows), models.fit_forecaster(windows), windows.select(
        "warehouse_id", F.date_add("day", 1).alias("_day"), F.col("window").alias("_w")))


def predict_inventory(ledger_rows: DataFrame, fitted: InventoryModels) -> DataFrame:
    """Ledger rows with the inventory anomaly score and next-day demand forecast.

    The forecast input of a row on day D is its warehouse's window ending on
    D-1, with that last day's stock replaced by the row's balance and its
    delivery time by balance / 15. Windows are one row per warehouse and day,
    joined by (warehouse, day).
    """
    scored = models.score_inventory(ledger_rows, fitted.balance)
    q = F.col("quantity").cast("double")
    size = models.WINDOW_DAYS * 4
    live = F.concat(F.slice("_w", 1, size - 4),
                    F.array(F.col("_w")[size - 4], q, q / F.lit(15.0), F.col("_w")[size - 1]))
    joined = scored.withColumn("_day", F.to_date("ts")).join(fitted.windows, ["warehouse_id", "_day"], "left")
    pred = F.when(F.col("_w").isNotNull(), models.linear_forecast(fitted.forecaster, live))
    return joined.withColumn("predicted_demand", pred).drop("_day", "_w")


def predict_changes(changes: DataFrame, fitted: InventoryModels) -> DataFrame:
    """Balance changes of a stream with their anomaly score and next-day demand forecast.

    The forecast input comes with each row: ``history`` has the units requested and the
    closing balance of the seven days before it, as the stream's own totals have them.
    """
    known = [F.col("history")[i].cast("double") for i in range(2 * models.WINDOW_DAYS)]
    known[-1] = F.col("quantity").cast("double")
    window = [x for demand, stock in zip(known[::2], known[1::2]) for x in (demand, stock, stock / F.lit(15.0), F.lit(0.0))]
    pred = F.when(F.col("history").isNotNull(), models.linear_forecast(fitted.forecaster, window))
    return models.score_inventory(changes, fitted.balance).withColumn("predicted_demand", pred)


def inventory_predictions(ledger_rows: DataFrame) -> DataFrame:
    """Ledger rows scored with models fitted on the same ledger."""
    return predict_inventory(ledger_rows, fit_inventory_models(ledger_rows))


def inventory_prediction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows with anomaly score and next-day demand forecast."""
    return inventory_predictions(inputs.ledger_rows(spark, data_dir)).select(
        "warehouse_id", "vaccine_id", "kind", "slot", "msg_partition", "msg_offset", "ts", "quantity",
        "anomaly_score", "predicted_demand")


def peak_predicted_demand(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                          lookback: dt.timedelta = dt.timedelta(seconds=5)) -> DataFrame:
    """The predicted-demand panel: highest recent forecast per vaccine."""
    preds = inventory_prediction_rows(spark, data_dir)
    recent = sensors.trailing(preds, lookback, _or_latest(preds, as_of))
    return recent.groupBy("vaccine_id").agg(F.max("predicted_demand").alias("peak_demand"))


def dashboard_snapshot(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                       threshold: float = 0.5) -> DataFrame:
    """The single-value panels at one moment, as one row."""
    est = inputs.estimated_orders(spark, data_dir)
    as_of = _or_latest(est, as_of)
    thr = orders.SLACK_THRESHOLD_S
    order_rows = est.select(F.lit(1).alias("_o"), (F.col("slack_s") > thr).alias("_d"),
                            (F.col("estimated_ts") > F.lit(as_of)).alias("_g"), F.lit(False).alias("_a"))
    ledger_rows = inventory_anomaly_rows(spark, data_dir).select(
        F.lit(0).alias("_o"), F.lit(False).alias("_d"), F.lit(False).alias("_g"),
        (F.col("anomaly_score") >= threshold).alias("_a"))
    # One aggregate over both inputs: no join between the panels.
    return order_rows.unionByName(ledger_rows).agg(
        F.lit(as_of).cast("timestamp").alias("as_of"),
        F.coalesce(F.sum("_o"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.count_if(F.col("_d")).alias("delayed_orders"), F.count_if(F.col("_g")).alias("ongoing_orders"),
        F.count_if(F.col("_a")).alias("inventory_anomalies"))
