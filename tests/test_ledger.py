"""The stock ledger and the distributed scan against plain Python folds."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from frostline.operators.ledger import ledger
from frostline.operators.scan import add_chunks, running_scan

T0 = dt.datetime(2026, 3, 2)
SCHEMA = "warehouse_id int, vaccine_id int, kind int, slot int, delta bigint, ts timestamp, msg_partition int, msg_offset bigint"


def brute_ledger(rows):
    """Reference fold: rows are (warehouse, kind, slot, delta, ts, partition, offset)."""
    out = {}
    for w in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == w), key=lambda r: (r[4], r[1], r[5], r[6], r[2]))
        b = 0
        for r in mine:
            skip = r[1] == 1 and b == 0
            if not skip:
                b += r[3]
            out[(r[1], r[5], r[6], r[2])] = (b, skip)
    return out


def _frame(spark, rows):
    return spark.createDataFrame([(w, w, k, s, d, ts, p, o) for (w, k, s, d, ts, p, o) in rows], SCHEMA)


def test_documented_example(spark):
    deltas = [-10, 50, -30, -20, -15, 50, -30, -30, -10, 60]
    rows = [(1, 0 if d > 0 else 1, 1, d, T0 + dt.timedelta(minutes=i), 0, i) for i, d in enumerate(deltas)]
    got = ledger(_frame(spark, rows)).orderBy("ts").collect()
    assert [r.quantity for r in got] == [0, 50, 20, 0, 0, 50, 20, -10, -20, 40]
    assert [r.skipped for r in got] == [True, False, False, False, True, False, False, False, False, False]


def _random_rows(seed, n=400, warehouses=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        w = rng.randint(1, warehouses)
        kind = 0 if rng.random() < 0.25 else 1
        delta = rng.choice([10, 20, 30, 50]) if kind == 0 else -rng.choice([5, 10, 20, 30])
        # Coarse times give many ties, ordered by kind, partition and offset.
        ts = T0 + dt.timedelta(minutes=rng.randint(0, 300))
        rows.append((w, kind, rng.randint(1, 2) if kind == 0 else 1, delta, ts, rng.randint(0, 3), i))
    return rows


def test_matches_fold_across_many_chunks(spark):
    rows = _random_rows(7)
    expected = brute_ledger(rows)
    assert sum(v[1] for v in expected.values()) > 10
    # A tiny chunk target forces every warehouse into many chunks.
    for small_chain in (0, 200_000):
        # small_chain=0 forces the pointer-doubling rounds.
        got = ledger(_frame(spark, rows), target_rows=7, small_chain=small_chain).collect()
        assert len(got) == len(rows)
        for r in got:
            assert (r.quantity, r.skipped) == expected[(r.kind, r.msg_partition, r.msg_offset, r.slot)]


def test_result_ignores_input_partitioning(spark):
    rows = _random_rows(11, n=200)
    a = ledger(_frame(spark, rows).repartition(7), target_rows=5)
    b = ledger(_frame(spark, rows).coalesce(1), target_rows=1000)
    key = ["kind", "msg_partition", "msg_offset", "slot"]
    assert sorted(a.select(*key, "quantity", "skipped").collect()) == \
        sorted(b.select(*key, "quantity", "skipped").collect())


def test_running_scan_matches_cumsum(spark):
    rng = random.Random(3)
    data = [(rng.randint(1, 3), T0 + dt.timedelta(seconds=rng.randint(0, 5000)), i, rng.randint(-5, 9))
            for i in range(300)]
    df = spark.createDataFrame(data, "k int, ts timestamp, o int, v long")
    got = running_scan(df, ["k"], ["ts", "o"], sums={"s": F.col("v")}, maxes={"m": F.col("v")},
                       target_rows=4).collect()
    for k in (1, 2, 3):
        mine = sorted((d for d in data if d[0] == k), key=lambda d: (d[1], d[2]))
        cum = np.cumsum([d[3] for d in mine])
        run_max = np.maximum.accumulate([d[3] for d in mine])
        by_o = {r.o: r for r in got if r.k == k}
        for i, d in enumerate(mine):
            assert by_o[d[2]].seq == i + 1
            assert by_o[d[2]].s == cum[i]
            assert by_o[d[2]].m == run_max[i]


def test_opening_balance_continues_a_ledger(spark):
    rows = _random_rows(5, n=200)
    cut = sorted(r[4] for r in rows)[100]
    whole = {(r.kind, r.msg_partition, r.msg_offset, r.slot): (r.quantity, r.skipped) for r in ledger(_frame(spark, rows)).collect()}
    early = ledger(_frame(spark, [r for r in rows if r[4] < cut]))
    opening = early.groupBy("warehouse_id").agg(F.max_by("quantity", "seq").alias("balance"))
    late = ledger(_frame(spark, [r for r in rows if r[4] >= cut]), opening=opening).collect()
    assert late
    assert all((r.quantity, r.skipped) == whole[r.kind, r.msg_partition, r.msg_offset, r.slot] for r in late)


def test_stray_times_leave_chunks_near_their_size(spark):
    rows = spark.range(20_000).select(F.lit(1).alias("k"), F.timestamp_seconds(F.col("id") + 1_700_000_000).alias("ts"))
    stray = spark.sql("select 1 as k, timestamp'2999-01-01' as ts union all select 1, timestamp'1970-01-01'")
    chunks = add_chunks(rows.unionAll(stray), ["k"], "ts", target_rows=500).groupBy("_chunk").count()
    assert chunks.agg(F.max("count")).first()[0] <= 1000
