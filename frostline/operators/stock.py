"""Stock movements, the ledger and the inventory panels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions.events import utc_day
from frostline.functions.schemas import MOVEMENT_COLUMNS, ORDER, RECEIPT
from frostline.operators.ledger import ARRIVAL_ORDER, LEDGER_ORDER, ledger
from frostline.operators.scan import running_scan
from frostline.operators.sensors import trailing

_EXTRA = ["timestamp", "msg_time"]


def factory_movements(updates: DataFrame) -> DataFrame:
    """Two receipt movements per factory update, one per shipment line (slot 1 first).

    One pass over the updates: the two lines are generated in place, not
    unioned from two scans. Both lines count even when they name the same
    vaccine; factory and batch ids are dropped; nulls are kept.
    """
    def line(n: int):
        return F.struct(F.col(f"vaccine_id_{n}").alias("vaccine_id"),
                        F.col(f"quantity_id_{n}").cast("bigint").alias("delta"), F.lit(n).alias("slot"))

    return (updates.select("*", F.inline(F.array(line(1), line(2))))
            .withColumn("warehouse_id", F.col("vaccine_id"))
            .withColumn("kind", F.lit(RECEIPT))
            .select(*MOVEMENT_COLUMNS, *[c for c in _EXTRA if c in updates.columns]))


def order_movements(orders: DataFrame) -> DataFrame:
    """One deduction per order at the warehouse holding its vaccine."""
    return (orders.withColumn("warehouse_id", F.col("vaccine_id"))
            .withColumn("kind", F.lit(ORDER)).withColumn("slot", F.lit(1))
            .withColumn("delta", -F.col("quantity").cast("bigint"))
            .select(*MOVEMENT_COLUMNS, *[c for c in _EXTRA if c in orders.columns]))


def usable(movements: DataFrame) -> DataFrame:
    """Movements that have a warehouse, a delta and a time."""
    return movements.filter(F.col("warehouse_id").isNotNull() & F.col("delta").isNotNull() & F.col("ts").isNotNull())


def stock_movements(receipts: DataFrame, deductions: DataFrame) -> DataFrame:
    """Receipts then orders, without movements lacking a warehouse, delta or time."""
    return usable(receipts.unionByName(deductions, allowMissingColumns=True))


def running_receipts(movements: DataFrame) -> DataFrame:
    """Running total of units received per warehouse after each receipt."""
    receipts = movements.filter(F.col("kind") == RECEIPT)
    return running_scan(receipts, ["warehouse_id"], ["ts", "msg_partition", "msg_offset", "slot"],
                        sums={"quantity": F.col("delta")}, seq=None).drop("_chunk")


def stock_ledger(movements: DataFrame) -> DataFrame:
    """Balance after every movement with the zero-stock skip rule (see :mod:`ledger`)."""
    return ledger(movements)


def skipped_orders(ledger_rows: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders skipped at zero stock, with their hospital and ordered units."""
    skipped = ledger_rows.filter(F.col("skipped")).select(
        "warehouse_id", "vaccine_id", "msg_partition", "msg_offset", "ts")
    return skipped.join(orders.select("msg_partition", "msg_offset", "hospital_id", "quantity"),
                        ["msg_partition", "msg_offset"])


def skipped_orders_by_hospital(skipped: DataFrame) -> DataFrame:
    """Hospitals hit by stockouts: skipped orders and units per hospital and vaccine."""
    return (skipped.groupBy("hospital_id", "vaccine_id")
            .agg(F.count(F.lit(1)).alias("skipped_orders"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def warehouse_fill_rate(ledger_rows: DataFrame) -> DataFrame:
    """Service level per warehouse: units requested by orders, units shipped, and the shipped share."""
    is_order = F.col("kind") == ORDER
    requested = F.coalesce(-F.sum(F.when(is_order, F.col("delta"))), F.lit(0)).cast("bigint")
    shipped = F.coalesce(-F.sum(F.when(is_order & ~F.col("skipped"), F.col("delta"))), F.lit(0)).cast("bigint")
    return (ledger_rows.groupBy("warehouse_id")
            .agg(F.count_if(is_order).alias("orders"), F.count_if(F.col("skipped")).alias("skipped"),
                 requested.alias("requested"), shipped.alias("shipped"))
            .withColumn("fill_rate", F.try_divide(F.col("shipped").cast("double"), F.col("requested").cast("double"))))


def final_stock_balances(ledger_rows: DataFrame) -> DataFrame:
    """Closing balance per warehouse with receipt and order totals."""
    last = F.struct(*LEDGER_ORDER)
    is_receipt, is_order = F.col("kind") == RECEIPT, F.col("kind") == ORDER
    return (ledger_rows.groupBy("warehouse_id")
            .agg(F.max_by("quantity", last).alias("balance"),
                 F.count_if(is_receipt).alias("receipts"),
                 F.coalesce(F.sum(F.when(is_receipt, F.col("delta"))), F.lit(0)).cast("bigint")
                 .alias("units_received"),
                 F.count_if(is_order).alias("orders"),
                 F.coalesce(-F.sum(F.when(is_order & ~F.col("skipped"), F.col("delta"))), F.lit(0))
                 .cast("bigint").alias("units_shipped"),
                 F.count_if(F.col("skipped")).alias("skipped"),
                 F.max("ts").alias("last_ts")))


def inventory_levels(ledger_rows: DataFrame, as_of: dt.datetime,
                     lookback: dt.timedelta = dt.timedelta(seconds=20)) -> DataFrame:
    """The inventory panel: highest balance per warehouse among recent rows."""
    return (trailing(ledger_rows, lookback, as_of)
            .groupBy("warehouse_id").agg(F.max("quantity").alias("quantity")))


def inventory_summary(levels: DataFrame) -> DataFrame:
    """Legend of the inventory chart: count, min, max and mean level."""
    return levels.agg(F.count(F.lit(1)).alias("warehouses"), F.min("quantity").alias("min_level"),
                      F.max("quantity").alias("max_level"), F.avg("quantity").alias("mean_level"))


def stockout_intervals(ledger_rows: DataFrame) -> DataFrame:
    """Maximal runs of ledger rows at or below zero stock per warehouse.

    Runs are islands of consecutive ledger positions: ``seq`` minus the
    running count of non-positive rows is constant within a run. Both come
    from the distributed scan, so no warehouse is sorted in one task. The
    end is the time of the row right after the run.
    """
    out = F.col("quantity") <= 0
    scanned = running_scan(ledger_rows.drop("seq"), ["warehouse_id"], LEDGER_ORDER,
                           sums={"_out": out.cast("long")})
    first = F.struct("seq", "kind", "msg_partition", "msg_offset", "slot", "ts")
    runs = (scanned.filter(out).withColumn("_run", F.col("seq") - F.col("_out"))
            .groupBy("warehouse_id", "_run")
            .agg(F.min(first).alias("f"), F.max("seq").alias("_last"),
                 F.count(F.lit(1)).alias("rows"), F.count_if(F.col("skipped")).alias("skipped"),
                 F.min("quantity").alias("min_balance")))
    after = scanned.select("warehouse_id", (F.col("seq") - 1).alias("_last"), F.col("ts").alias("end_ts"))
    return (runs.join(after, ["warehouse_id", "_last"], "left")
            .select("warehouse_id", F.col("f.kind").alias("start_kind"),
                    F.col("f.msg_partition").alias("start_partition"),
                    F.col("f.msg_offset").alias("start_offset"), F.col("f.slot").alias("start_slot"),
                    F.col("f.ts").alias("start_ts"), "end_ts", "rows", "skipped", "min_balance"))


def daily_stock_position(ledger_rows: DataFrame) -> DataFrame:
    """Per warehouse and UTC day: received, requested, shipped and closing balance.

    Daily aggregates come from a hash aggregate; days without rows are
    generated per warehouse from its first to last day and carry the previous
    closing balance. The per-day table has one row per warehouse and day.
    """
    is_order = F.col("kind") == ORDER
    daily = (ledger_rows.withColumn("day", utc_day(F.col("ts")))
             .groupBy("warehouse_id", "day")
             .agg(F.sum(F.when(F.col("kind") == RECEIPT, F.col("delta"))).alias("received"),
                  (-F.sum(F.when(is_order, F.col("delta")))).alias("requested"),
                  (-F.sum(F.when(is_order & ~F.col("skipped"), F.col("delta")))).alias("shipped"),
                  F.max_by("quantity", F.struct(*LEDGER_ORDER)).alias("_close")))
    days = (daily.groupBy("warehouse_id").agg(F.min("day").alias("_d0"), F.max("day").alias("_d1"))
            .select("warehouse_id", F.explode(F.sequence("_d0", "_d1", F.expr("INTERVAL 1 DAY"))).alias("day")))
    upto = Window.partitionBy("warehouse_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (days.join(daily, ["warehouse_id", "day"], "left")
            .select("warehouse_id", "day",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("received", "requested", "shipped")],
                    F.last("_close", ignorenulls=True).over(upto).cast("bigint").alias("closing")))


def stock_position(ledger_rows: DataFrame, period: str = "1 hour") -> DataFrame:
    """Per warehouse and time bucket of ``period``: received, requested, shipped and closing balance.

    The bucketed form of :func:`daily_stock_position` for periods other than
    a UTC day (``period_start`` is the bucket's start). Buckets without rows
    carry the previous closing balance; the bucket table is one row per
    warehouse and bucket.
    """
    is_order = F.col("kind") == ORDER
    per = (ledger_rows.withColumn("period_start", F.window("ts", period).start)
           .groupBy("warehouse_id", "period_start")
           .agg(F.sum(F.when(F.col("kind") == RECEIPT, F.col("delta"))).alias("received"),
                (-F.sum(F.when(is_order, F.col("delta")))).alias("requested"),
                (-F.sum(F.when(is_order & ~F.col("skipped"), F.col("delta")))).alias("shipped"),
                F.max_by("quantity", F.struct(*LEDGER_ORDER)).alias("_close")))
    buckets = (per.groupBy("warehouse_id").agg(F.min("period_start").alias("_p0"), F.max("period_start").alias("_p1"))
               .select("warehouse_id", F.explode(F.sequence("_p0", "_p1", F.expr(f"INTERVAL {period}")))
                       .alias("period_start")))
    upto = Window.partitionBy("warehouse_id").orderBy("period_start").rowsBetween(Window.unboundedPreceding, 0)
    return (buckets.join(per, ["warehouse_id", "period_start"], "left")
            .select("warehouse_id", "period_start",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("received", "requested", "shipped")],
                    F.last("_close", ignorenulls=True).over(upto).cast("bigint").alias("closing")))


def reconcile_live_stock(movements: DataFrame) -> DataFrame:
    """Closing balances per warehouse and day as kept live, in arrival order, against the event-order ledger.

    A movement is late for the days from its event to the one before its
    arrival. Both ends are marked, so a running sum over the per-day table
    counts the late ones without a row for each day in between.
    """
    closing = daily_stock_position(ledger(movements)).select("warehouse_id", "day", F.col("closing").alias("ledger_closing"))
    live = (ledger(movements, order=ARRIVAL_ORDER).groupBy("warehouse_id", utc_day(F.col("msg_time")).alias("day"))
            .agg(F.max_by("quantity", F.struct(*ARRIVAL_ORDER)).alias("live")))
    ends = F.array(*[F.struct(utc_day(F.col(c)).alias("day"), F.lit(sign).alias("late"), (sign * F.col("delta")).alias("units"))
                     for c, sign in (("ts", 1), ("msg_time", -1))])
    late = (movements.filter(utc_day(F.col("ts")) < utc_day(F.col("msg_time"))).select("warehouse_id", F.inline(ends))
            .groupBy("warehouse_id", "day").agg(F.sum("late").alias("late"), F.sum("units").alias("units")))
    upto = Window.partitionBy("warehouse_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    so_far = lambda c: F.coalesce(c.over(upto), F.lit(0)).cast("bigint")
    every = closing.join(live, ["warehouse_id", "day"], "full").join(late, ["warehouse_id", "day"], "full")
    return (every.select("warehouse_id", "day", "ledger_closing", so_far(F.last("live", ignorenulls=True)).alias("live_closing"),
                         so_far(F.sum("late")).alias("late_movements"), so_far(F.sum("units")).alias("late_units"))
            .filter("ledger_closing is not null")
            .select("warehouse_id", "day", "ledger_closing", "live_closing",
                    (F.col("live_closing") - F.col("ledger_closing")).alias("difference"), "late_movements", "late_units"))


def factory_output_daily(updates: DataFrame) -> DataFrame:
    """Lines, units and distinct batches per factory, vaccine and UTC day."""
    def line(n: int):
        return F.struct(F.col(f"vaccine_id_{n}").alias("vaccine_id"),
                        F.col(f"quantity_id_{n}").alias("quantity"), F.col(f"batch_id_{n}").alias("batch_id"))

    lines = (updates.select("factory_id", "ts", F.inline(F.array(line(1), line(2))))
             .filter(F.col("factory_id").isNotNull() & F.col("vaccine_id").isNotNull()
                     & F.col("quantity").isNotNull() & F.col("ts").isNotNull()))
    return (lines.withColumn("day", utc_day(F.col("ts")))
            .groupBy("factory_id", "vaccine_id", "day")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("units"),
                 F.count_distinct("batch_id").alias("batches")))
