"""Delivery estimates and the order panels on hand-made boundary cases."""

from __future__ import annotations

import datetime as dt

from frostline.operators import orders
from frostline.sources.feeds import kafka_options

PLACED = dt.datetime(2024, 1, 1, 22, 0, 0)


def _routes(spark):
    # A made-up route grid: warehouses 1..5 by hospitals 1..10.
    rows = [(w * 100 + h, w, h, (3 * h + 7 * w) % 10 + 1) for w in range(1, 6) for h in range(1, 11)]
    return spark.createDataFrame(rows, "route_id long, warehouse_id int, hospital_id int, transit_hours int")


def _orders(spark, pairs, placed=PLACED, promise=dt.timedelta(hours=48)):
    rows = [(i, 0, h, v, 10, placed, placed + promise) for i, (h, v) in enumerate(pairs)]
    return spark.createDataFrame(rows, "msg_offset long, msg_partition int, hospital_id int, vaccine_id int, "
                                       "quantity int, ts timestamp, expected_ts timestamp")


def test_estimates_and_slack_rule(spark):
    cases = [((1, 1), 1, "2024-01-01 23:00:00", True), ((5, 1), 3, "2024-01-02 01:00:00", True),
             ((2, 1), 4, "2024-01-02 02:00:00", False), ((10, 5), 6, "2024-01-02 04:00:00", False),
             ((11, 1), None, None, False)]
    est = orders.estimate_delivery(orders.attach_routes(_orders(spark, [c[0] for c in cases]), _routes(spark)))
    got = {r.msg_offset: r for r in est.collect()}
    for i, (_, hours, text, counted) in enumerate(cases):
        assert got[i].transit_hours == hours
        assert got[i].estimated_delivery == text
        assert (got[i].slack_s is not None and got[i].slack_s > orders.SLACK_THRESHOLD_S) == counted
    assert got[1].slack_s == 162000
    assert orders.delayed_orders(est).first().delayed_orders == 2


def test_late_rule_and_ongoing_boundary(spark):
    routes = spark.createDataFrame([(1, 1, 1, 48), (2, 1, 2, 49)],
                                   "route_id long, warehouse_id int, hospital_id int, transit_hours int")
    est = orders.estimate_delivery(orders.attach_routes(_orders(spark, [(1, 1), (2, 1)]), routes))
    assert orders.late_orders(est).first().late_orders == 1
    assert orders.delayed_orders(est, rule="late").first().delayed_orders == 1
    at_48 = PLACED + dt.timedelta(hours=48)
    assert orders.ongoing_orders(est, at_48).first().ongoing_orders == 1
    assert orders.ongoing_orders(est, at_48 - dt.timedelta(seconds=1)).first().ongoing_orders == 2


def test_kafka_options_pass_security_through():
    opts = kafka_options("broker:9092", {"sasl.mechanism": "PLAIN", "kafka.security.protocol": "SASL_SSL"})
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "kafka.sasl.mechanism": "PLAIN",
                    "kafka.security.protocol": "SASL_SSL"}
