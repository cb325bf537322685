"""Jobs that publish messages and land dashboard tables.

Each job works under an output folder (by default a fresh one in the shared
checkpoint location) and returns the rows of the tables it keeps there. Run
again on the same folder, it takes in what has landed since and neither loses
nor repeats rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.events import parse_event_time
from frostline.operators import encode, orders, sensors, stock
from frostline.operators.ledger import LEDGER_ORDER
from frostline.plans import queries
from frostline.session import scratch_path
from frostline.sources.tables import read_table, replace_days
from frostline.streaming import runs
from frostline.streaming.ledger_table import LedgerTable

PREDICTION_SCHEMA = ("warehouse_id int, vaccine_id int, kind int, slot int, msg_partition int, msg_offset bigint, "
                     "ts timestamp, timestamp string, quantity bigint, anomaly_score double, predicted_demand double")


def sensor_violation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and flag every sensor record as a stream from the earliest offset; publish and land them."""
    return runs.stream_sensor_flags(spark, data_dir)


def order_confirmation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirm every order as a stream: confirmed orders, their messages and stock movements, fanned out."""
    return runs.stream_order_confirmation(spark, data_dir)


def stock_ledger_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The stock ledger over both feeds: balances kept across runs, each change published."""
    out = out or scratch_path(spark, "stock_ledger_job")
    return runs.run_ledger(spark, data_dir, out).rows().select(*queries.LEDGER_COLUMNS)


def _predictions(spark: SparkSession, out: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    return read_table(spark, f"{out}/inventory_predictions", start, end, PREDICTION_SCHEMA)


def inventory_prediction_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Score the ledger table of the stock ledger job for anomalies and next-day demand; publish and land the scores.

    The models are fitted on the whole ledger, so every run gives all rows new scores.
    """
    out = out or scratch_path(spark, "inventory_prediction_job")
    stock_ledger_job(spark, data_dir, out)
    scored = queries.inventory_predictions(LedgerTable(spark, f"{out}/stock", LEDGER_ORDER).rows())
    columns = [c.split()[0] for c in PREDICTION_SCHEMA.split(", ")]
    replace_days(scored.select(*columns, "event_date"), f"{out}/inventory_predictions")
    encode.encode_predictions(_predictions(spark, out)).write.mode("overwrite").parquet(f"{out}/inventory_predictions_topic")
    return _predictions(spark, out).drop("timestamp", "event_date")


def land_dashboard_tables(spark: SparkSession, data_dir: str, out: str) -> None:
    """Bring the four dashboard tables under ``out`` up to date with the landed feeds."""
    runs.stream_sensor_flags(spark, data_dir, out)
    runs.stream_order_confirmation(spark, data_dir, out)
    inventory_prediction_job(spark, data_dir, out)


def dashboard_tables(spark: SparkSession, out: str, start: dt.date | None = None, end: dt.date | None = None) -> dict[str, DataFrame]:
    """The landed tables by name, with ``event_date``; a range of dates reads only its folders."""
    return {
        "flagged_readings": read_table(spark, f"{out}/flagged_readings", start, end, queries.FLAGGED_SCHEMA),
        "confirmed_orders": read_table(spark, f"{out}/confirmed_orders", start, end, queries.CONFIRMED_SCHEMA),
        "inventory_updates": LedgerTable(spark, f"{out}/stock", LEDGER_ORDER).rows(start, end),
        "inventory_predictions": _predictions(spark, out, start, end),
    }


def dashboard_tables_job(spark: SparkSession, data_dir: str, out: str | None = None, start: dt.date | None = None,
                         end: dt.date | None = None) -> DataFrame:
    """Land the four derived streams as event-date tables and count rows per table and date."""
    out = out or scratch_path(spark, "dashboard_tables")
    land_dashboard_tables(spark, data_dir, out)
    counts = [rows.groupBy("event_date").agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "event_date", "rows")
              for name, rows in dashboard_tables(spark, out, start, end).items()]
    return reduce(DataFrame.unionByName, counts)


PANEL_COLUMNS = {"id": "string", "msg_partition": "int", "msg_offset": "bigint", "ts": "timestamp", "temperature": "double",
                 "humidity": "double", "radiation": "double", "violation_status": "string", "value": "double",
                 "predicted_demand": "double"}


def _latest(table: DataFrame) -> dt.datetime:
    """The latest event time, read from the newest date's folder only."""
    day = table.agg(F.max("event_date")).first()[0]
    return sensors.latest_time(table.filter(F.col("event_date") == F.lit(day)))


def dashboard_panels(tables: dict[str, DataFrame], as_of: dt.datetime | None = None, threshold: float = 0.5) -> DataFrame:
    """All eight panels from the landed tables; panels with a look-back read only the dates it reaches."""
    flagged, confirmed, ledger_rows, scores = tables.values()
    estimated = orders.estimate_delivery(
        confirmed.drop("estimated_delivery").withColumn("expected_ts", parse_event_time(F.col("expected_delivery"))))
    now = lambda table: as_of or _latest(table)
    status = sensors.violation_status(sensors.trailing(flagged, dt.timedelta(seconds=7), now(flagged)))
    single = lambda df: df.select(F.col(df.columns[0]).alias("value"))
    panels = {
        "vehicle_status": status.withColumn("id", F.col("vehicle_id")),
        "inventory_levels": stock.inventory_levels(ledger_rows, now(ledger_rows)).toDF("id", "value"),
        "units_by_vaccine": orders.units_by_vaccine(confirmed).select(F.col("vaccine_id").alias("id"), F.col("units").alias("value")),
        "predicted_demand": sensors.trailing(scores, dt.timedelta(seconds=5), now(scores)).groupBy(
            F.col("vaccine_id").alias("id")).agg(F.max("predicted_demand").alias("predicted_demand")),
        "total_orders": single(orders.total_orders(confirmed)),
        "delayed_orders": single(orders.delayed_orders(estimated)),
        "ongoing_orders": single(orders.ongoing_orders(estimated, now(confirmed))),
        "inventory_anomalies": scores.agg(F.count_if(F.col("anomaly_score") >= threshold).alias("value")),
    }
    shaped = [df.select(F.lit(name).alias("panel"), *[
        (F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c) for c, kind in PANEL_COLUMNS.items()])
        for name, df in panels.items()]
    return reduce(DataFrame.unionByName, shaped)


def dashboard_refresh_job(spark: SparkSession, data_dir: str, out: str | None = None, as_of: dt.datetime | None = None) -> DataFrame:
    """Land what is new, then refresh all dashboard panels from the landed tables alone."""
    out = out or scratch_path(spark, "dashboard_tables")
    land_dashboard_tables(spark, data_dir, out)
    return dashboard_panels(dashboard_tables(spark, out), as_of)


def feed_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally land the decoded feeds and a quarantine table; count rows per feed, date and status."""
    return runs.feed_landing(spark, data_dir)
