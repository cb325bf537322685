"""Dashboard panels as they change from second to second.

An order enters a panel in the second it arrives and leaves it, where the panel counts
only current ones, in the second its time has passed. Both are known when it arrives, so
a batch of orders comes down to one row per panel and second. Such rows add up over
batches, and a panel's value at any moment is their sum up to then: a refresh reads them
and not the orders, and values go on changing when no message arrives.

The stock panels show the highest value among recent rows. Each row counts from the second
it arrives until its event time is too old, so a batch comes down to the highest value per
panel and such span. Highest values merge over batches, in any order and any number of times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.operators.orders import SLACK_THRESHOLD_S

CHANGE_SCHEMA = "panel string, id string, second bigint, amount bigint, known bigint"
PEAK_SCHEMA = "panel string, id string, counts_from bigint, counts_until bigint, value double"
COUNTS = ("total_orders", "delayed_orders", "ongoing_orders")


def _second(time: Column) -> Column:
    """The first whole second that is not before ``time``."""
    return F.ceil(F.unix_micros(time) / 1_000_000)


def order_panel_changes(estimated: DataFrame, threshold_s: int = SLACK_THRESHOLD_S) -> DataFrame:
    """Per panel, id and second: how much its value changes (``amount``) and by how many known quantities.

    Panels: ``total_orders``, ``delayed_orders`` (promised more than ``threshold_s`` after the
    estimate), ``ongoing_orders`` (estimate still ahead), and ``units_by_vaccine`` with the vaccine as id.
    """
    arrived, due = _second(F.col("msg_time")), _second(F.col("estimated_ts"))
    change = lambda panel, when, amount=1, second=arrived, id=None, known=1: F.when(when, F.struct(
        F.lit(panel).alias("panel"), F.lit(id).cast("string").alias("id") if id is None else id.alias("id"), second.alias("second"),
        (F.lit(amount) if isinstance(amount, int) else amount).cast("bigint").alias("amount"),
        (F.lit(known) if isinstance(known, int) else known).cast("bigint").alias("known")))
    units = F.coalesce(F.col("quantity"), F.lit(0))
    changes = F.array_compact(F.array(
        change("total_orders", F.lit(True)),
        change("delayed_orders", F.col("slack_s") > threshold_s),
        change("ongoing_orders", due > arrived),
        change("ongoing_orders", due > arrived, -1, due, known=0),
        change("units_by_vaccine", F.lit(True), units, id=F.col("vaccine_id").cast("string"),
               known=F.col("quantity").isNotNull().cast("int"))))
    return merged(estimated.select(F.inline(changes)))


def merged(changes: DataFrame) -> DataFrame:
    """One row per panel, id and second, from any number of batches."""
    return changes.groupBy("panel", "id", "second").agg(F.sum("amount").alias("amount"), F.sum("known").alias("known"))


def panels_at(changes: DataFrame, second: int) -> DataFrame:
    """Every panel's value at one moment, a unix time in seconds: ``panel``, ``id`` and ``value``."""
    base = changes.sparkSession.createDataFrame([(panel, None, second, 0, 1) for panel in COUNTS], CHANGE_SCHEMA)
    so_far = changes.filter(F.col("second") <= second).unionByName(base)
    return so_far.groupBy("panel", "id").agg(F.when(F.sum("known") > 0, F.sum("amount")).cast("double").alias("value"))


def panel_history(changes: DataFrame, until: int | None = None) -> DataFrame:
    """What each panel showed when: one row per run of seconds with the same value.

    Columns: ``panel``, ``id``, ``shown_from``, ``shown_until`` and ``value``. Counts cover every
    second from the first arrival to ``until`` (a unix time; by default the last arrival); a
    vaccine appears with its first order. The windows run over rows per second, whose number
    depends on the time covered and not on the orders.
    """
    arrivals = changes.filter("panel = 'total_orders'").agg(F.min("second").alias("first"), F.max("second").alias("last")).first()
    first, last = arrivals["first"] or 0, until if until is not None else arrivals["last"] or -1
    base = changes.sparkSession.createDataFrame(
        [(panel, None, first, 0, 1) for panel in COUNTS] if arrivals["first"] is not None else [], CHANGE_SCHEMA)
    in_order = Window.partitionBy("panel", "id").orderBy("second")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    values = merged(changes.filter(F.col("second") <= last).unionByName(base)).select(
        "panel", "id", "second", F.when(F.sum("known").over(so_far) > 0, F.sum("amount").over(so_far)).cast("double").alias("value"))
    before = F.lag(F.struct("value")).over(in_order)
    runs = values.withColumn("_new", before.isNull() | ~before["value"].eqNullSafe(F.col("value"))).filter("_new")
    return runs.select("panel", "id", F.timestamp_seconds("second").alias("shown_from"),
                       F.timestamp_seconds(F.coalesce(F.lead("second").over(in_order) - 1, F.lit(last))).alias("shown_until"), "value")


def stock_panel_peaks(scored: DataFrame, level_s: int = 20, demand_s: int = 5) -> DataFrame:
    """Highest values of the stock panels per span of seconds in which they count.

    ``scored`` are balance changes with their forecast. Panels: ``inventory_levels``, the balance
    by warehouse over the last ``level_s`` seconds of event time, and ``peak_predicted_demand``,
    the forecast by vaccine over the last ``demand_s``. Rows that arrive later than that never count.
    """
    peak = lambda panel, id, lookback, value: F.struct(
        F.lit(panel).alias("panel"), F.col(id).cast("string").alias("id"), _second(F.col("msg_time")).alias("counts_from"),
        (F.floor(F.unix_micros("ts") / 1_000_000) + lookback).alias("counts_until"), F.col(value).cast("double").alias("value"))
    rows = scored.select(F.inline(F.array(peak("inventory_levels", "warehouse_id", level_s, "quantity"),
                                          peak("peak_predicted_demand", "vaccine_id", demand_s, "predicted_demand"))))
    return (rows.filter("counts_from <= counts_until").groupBy("panel", "id", "counts_from", "counts_until")
            .agg(F.max("value").alias("value")))


def peaks_at(peaks: DataFrame, second: int) -> DataFrame:
    """The stock panels at one moment, a unix time in seconds; ids without recent rows are absent."""
    return (peaks.filter((F.col("counts_from") <= second) & (F.col("counts_until") >= second))
            .groupBy("panel", "id").agg(F.max("value").alias("value")))


def peak_history(peaks: DataFrame, until: int | None = None) -> DataFrame:
    """What each stock panel showed when, up to ``until`` (by default the last arrival).

    Columns are those of :func:`panel_history`; no row covers the seconds in which an id was absent.
    """
    last = until if until is not None else peaks.agg(F.max("counts_from")).first()[0] or 0
    seconds = F.explode(F.sequence("counts_from", F.least("counts_until", F.lit(last))))
    shown = (peaks.filter(F.col("counts_from") <= last).select("panel", "id", seconds.alias("second"), "value")
             .groupBy("panel", "id", "second").agg(F.max("value").alias("value")))
    in_order = Window.partitionBy("panel", "id").orderBy("second")
    follows = F.lag(F.struct(F.col("second") + 1, "value")).over(in_order).eqNullSafe(F.struct("second", "value"))
    numbered = shown.withColumn("_new", (~follows).cast("int")).withColumn("_run", F.sum("_new").over(in_order))
    return numbered.groupBy("panel", "id", "_run").agg(
        F.timestamp_seconds(F.min("second")).alias("shown_from"), F.timestamp_seconds(F.max("second")).alias("shown_until"),
        F.first("value").alias("value")).drop("_run")
