"""Order confirmation: routes, delivery estimates and the order panels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions.events import format_event_time, utc_day

# Promise slack above which the dashboard counts an order as "delayed": 44 hours.
SLACK_THRESHOLD_S = 158400


def attach_routes(orders: DataFrame, routes: DataFrame) -> DataFrame:
    """Add ``transit_hours`` (and the matching ``route_id``) from the route table.

    Warehouse w serves vaccine w, so the route is (vaccine_id, hospital_id).
    A left join keeps every order; a null id never matches. The route table
    grows with hospitals, not with orders, so Spark's size check makes this a
    broadcast hash join and the orders are never shuffled for it.
    """
    r = routes.select(F.col("warehouse_id").alias("_r_wh"), F.col("hospital_id").alias("_r_h"),
                      "route_id", F.col("transit_hours"))
    joined = orders.join(r, (orders["vaccine_id"] == r["_r_wh"]) & (orders["hospital_id"] == r["_r_h"]), "left")
    return joined.drop("_r_wh", "_r_h")


def estimate_delivery(routed: DataFrame) -> DataFrame:
    """Estimated delivery = order time + transit hours, with its slack against the promise."""
    est = F.timestamp_add("HOUR", F.col("transit_hours"), F.col("ts"))
    return (routed.withColumn("estimated_ts", est)
            .withColumn("estimated_delivery", format_event_time(F.col("estimated_ts")))
            .withColumn("slack_s", F.timestamp_diff("SECOND", F.col("estimated_ts"), F.col("expected_ts"))))


def delivery_features(routed: DataFrame) -> DataFrame:
    """Features [transit_hours, distance, quantity, hour of order]; distance equals transit hours."""
    parts = [F.col("transit_hours"), F.col("transit_hours"), F.col("quantity"), F.hour("ts")]
    any_null = F.lit(False)
    for p in parts:
        any_null = any_null | p.isNull()
    return routed.withColumn("features", F.when(~any_null, F.array(*[p.cast("double") for p in parts])))


def orders_without_route(routed: DataFrame) -> DataFrame:
    """Orders with known ids that get no estimate, per (hospital, vaccine)."""
    missing = routed.filter(F.col("hospital_id").isNotNull() & F.col("vaccine_id").isNotNull()
                            & F.col("transit_hours").isNull())
    return (missing.groupBy("hospital_id", "vaccine_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.max(F.col("route_id").isNotNull()).alias("route_row")))


def total_orders(orders: DataFrame) -> DataFrame:
    """Number of orders; no order is ever rejected."""
    return orders.agg(F.count(F.lit(1)).alias("total_orders"))


def delayed_orders(estimated: DataFrame, threshold_s: int = SLACK_THRESHOLD_S, rule: str = "slack") -> DataFrame:
    """The delayed-orders panel.

    ``rule="slack"`` counts orders whose promise exceeds the estimate by more
    than ``threshold_s`` (the panel's rule, which picks the fastest routes);
    ``rule="late"`` counts estimates after the promise.
    """
    if rule == "late":
        return late_orders(estimated).withColumnRenamed("late_orders", "delayed_orders")
    return estimated.agg(F.count_if(F.col("slack_s") > threshold_s).alias("delayed_orders"))


def late_orders(estimated: DataFrame) -> DataFrame:
    """Orders whose estimate falls after the promised delivery."""
    return estimated.agg(F.count_if(F.col("estimated_ts") > F.col("expected_ts")).alias("late_orders"))


def ongoing_orders(estimated: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Orders still on their way at ``as_of`` (estimate strictly later)."""
    return estimated.agg(F.count_if(F.col("estimated_ts") > F.lit(as_of)).alias("ongoing_orders"))


def units_by_vaccine(orders: DataFrame) -> DataFrame:
    """Units and orders per vaccine id, ordered by vaccine with unknown ids last."""
    return (orders.groupBy("vaccine_id")
            .agg(F.sum("quantity").cast("bigint").alias("units"), F.count(F.lit(1)).alias("orders"))
            .orderBy(F.col("vaccine_id").asc_nulls_last()))


def orders_by_hospital_day(orders: DataFrame) -> DataFrame:
    """Orders, units, distinct vaccines and largest order per hospital and UTC day."""
    return (orders.filter(F.col("hospital_id").isNotNull() & F.col("ts").isNotNull())
            .withColumn("day", utc_day(F.col("ts")))
            .groupBy("hospital_id", "day")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
                 F.count_distinct("vaccine_id").alias("vaccines"),
                 F.max("quantity").alias("max_quantity")))


def hospital_delivery_performance(estimated: DataFrame, threshold_s: int = SLACK_THRESHOLD_S) -> DataFrame:
    """Per hospital: orders, routed orders, transit times, and slack-rule and late counts."""
    return (estimated.filter(F.col("hospital_id").isNotNull())
            .groupBy("hospital_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count("transit_hours").alias("routed"),
                 F.avg("transit_hours").alias("mean_transit_hours"),
                 F.max("transit_hours").alias("max_transit_hours"),
                 F.count_if(F.col("slack_s") > threshold_s).alias("fast"),
                 F.count_if(F.col("estimated_ts") > F.col("expected_ts")).alias("late")))
