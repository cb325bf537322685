"""The stock ledger: per-warehouse balances with the zero-stock rule.

Per warehouse the balance ``b`` starts at 0 and movements apply in ledger
order. A receipt adds its delta. An order adds its (negative) delta unless
``b`` is exactly 0, in which case it is skipped and ``b`` stays 0. The
balance may go negative and keeps falling once it has.

This is neither a prefix sum nor a floor at zero, and warehouses are few, so
a per-warehouse sequential fold would put a large share of all movements
in one task. The batch ledger is computed in parallel instead:

* ``P[i]``, the running sum of all deltas, and ``seq[i]``, the row number,
  come from the distributed scan in :mod:`frostline.operators.scan`.
* After a skip at row ``s`` the balance is 0, so until the next skip the
  balance is ``P[i] - P[s]``. The next skip is therefore the first later
  order ``j`` with ``P[j-1] == P[s]``. The start of the ledger acts as a skip
  at row 0 with ``P[0] = 0``.
* That "next skip" pointer is found for every order at once with a window
  partitioned by (warehouse, level), a key with many values.
* The real skips are the pointer chain from row 0. Only rows that some
  pointer targets can lie on it, which prunes the graph to a small set in
  practice; a pruned table below a checked size is walked per warehouse in
  one task. Beyond that, reachability uses pointer doubling: the number of
  distributed rounds grows with the logarithm of the chain length.
* Each row's balance is ``P[i]`` minus ``P`` at the last skip at or before
  it, a running maximum from the same distributed scan.

Every step is a Spark join, aggregate or window; lineage is cut with
``checkpoint()`` in the shared checkpoint folder.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions.schemas import ORDER, RECEIPT
from frostline.operators.scan import running_scan
from frostline.session import materialize

LEDGER_ORDER = ["ts", "kind", "msg_partition", "msg_offset", "slot"]
ARRIVAL_ORDER = ["msg_time", "kind", "msg_partition", "msg_offset", "slot"]


def _checkpoint(df: DataFrame) -> DataFrame:
    return materialize(df)


def _skip_pointers(scanned: DataFrame) -> DataFrame:
    """For every order, and for the ledger start, the next order that would be skipped.

    A row ``src`` with level ``P[src]`` points to the first order ``dst > src``
    whose balance before it would be 0 if ``src`` were the last skip, i.e.
    ``P[dst] - delta[dst] == P[src]``.
    """
    orders = scanned.filter(F.col("kind") == ORDER)
    roots = scanned.select("warehouse_id").distinct().select(
        "warehouse_id", F.lit(0).cast("long").alias("level"), F.lit(0).cast("long").alias("seq"))
    queries = orders.select("warehouse_id", F.col("P").alias("level"), "seq").unionByName(roots) \
        .withColumn("_cand", F.lit(None).cast("long")).withColumn("_type", F.lit(0))
    candidates = orders.select("warehouse_id", (F.col("P") - F.col("delta")).alias("level"), "seq",
                               F.col("seq").alias("_cand"), F.lit(1).alias("_type"))
    # Scanning each level's rows from the latest down, the most recent candidate
    # seen is the first one after the current row. At equal seq the query sorts
    # first, so a row never points to itself.
    later = (Window.partitionBy("warehouse_id", "level").orderBy(F.col("seq").desc(), F.col("_type").asc())
             .rowsBetween(Window.unboundedPreceding, 0))
    return (queries.unionByName(candidates)
            .withColumn("dst", F.last("_cand", ignorenulls=True).over(later))
            .filter((F.col("_type") == 0) & F.col("dst").isNotNull())
            .select("warehouse_id", F.col("seq").alias("src"), "dst"))


def _follow(pdf: pd.DataFrame) -> pd.DataFrame:
    """Walk one warehouse's pointer chain from row 0 (used on a size-checked pointer table)."""
    nxt = dict(zip(pdf["src"].to_numpy().tolist(), pdf["dst"].to_numpy().tolist()))
    chain, node = [], nxt.get(0)
    while node is not None:
        chain.append(node)
        node = nxt.get(node)
    return pd.DataFrame({"warehouse_id": np.full(len(chain), pdf["warehouse_id"].iloc[0], dtype=np.int32),
                         "seq": np.array(chain, dtype=np.int64)})


def _chain_from_start(pointers: DataFrame, max_rounds: int = 64, small_chain: int = 200_000) -> DataFrame:
    """Rows reachable from row 0 along the pointers: the skipped orders.

    Only rows some pointer targets can be on the chain, so the pointer table
    is first pruned to those. When the pruned table is small (a size checked
    here, ``small_chain`` rows), each warehouse's chain is walked in one task.
    Otherwise pointer doubling runs: ``jump`` holds pointers of length 2**k
    and ``reached`` all chain rows at distance below 2**k, so each round
    extends both with one join, and the loop ends when no pointer of the
    current length remains.
    """
    targets = pointers.select("warehouse_id", F.col("dst").alias("src")).distinct()
    starts = pointers.filter(F.col("src") == 0).select("warehouse_id", "src")
    jump = _checkpoint(pointers.join(targets.unionByName(starts), ["warehouse_id", "src"], "left_semi"))
    if jump.count() <= small_chain:
        return jump.groupBy("warehouse_id").applyInPandas(_follow, "warehouse_id int, seq long")
    reached = _checkpoint(starts.select("warehouse_id", F.col("src").alias("node")))
    for _ in range(max_rounds):
        if jump.isEmpty():
            break
        step = reached.join(jump.withColumnRenamed("src", "node"), ["warehouse_id", "node"]) \
            .select("warehouse_id", F.col("dst").alias("node"))
        reached = _checkpoint(reached.unionByName(step))
        a, b = jump.alias("a"), jump.alias("b")
        jump = _checkpoint(a.join(b, (F.col("a.warehouse_id") == F.col("b.warehouse_id"))
                                  & (F.col("a.dst") == F.col("b.src")))
                           .select(F.col("a.warehouse_id"), F.col("a.src"), F.col("b.dst")))
    else:
        raise RuntimeError("skip chain did not resolve within the round limit")
    return reached.filter(F.col("node") > 0).withColumnRenamed("node", "seq")


def ledger(movements: DataFrame, target_rows: int = 1_000_000, small_chain: int = 200_000,
           order: list[str] = LEDGER_ORDER, opening: DataFrame | None = None) -> DataFrame:
    """Balance after every movement, with ``skipped`` marking orders met at zero stock.

    ``movements`` needs warehouse_id, kind, delta and the columns of ``order``,
    the first of them a time, none null. ``opening`` (warehouse_id, balance)
    gives the stock before the first movement, 0 where it has no row. Adds
    ``quantity`` (the balance after the row), ``skipped`` and ``seq`` (ledger
    position).
    """
    base = _checkpoint(movements)
    scanned = running_scan(base, ["warehouse_id"], order, sums={"P": F.col("delta")}, target_rows=target_rows)
    if opening is not None:
        scanned = (scanned.join(opening.select("warehouse_id", F.col("balance").alias("_open")), "warehouse_id", "left")
                   .withColumn("P", F.col("P") + F.coalesce("_open", F.lit(0))).drop("_open"))
    scanned = _checkpoint(scanned)
    skipped = _chain_from_start(_skip_pointers(scanned), small_chain=small_chain).withColumn("skipped", F.lit(True))
    marked = (scanned.join(skipped, ["warehouse_id", "seq"], "left")
              .withColumn("skipped", F.coalesce(F.col("skipped"), F.lit(False))))
    level = F.when(F.col("skipped"), F.struct(F.col("seq"), F.col("P")))
    filled = running_scan(marked, ["warehouse_id"], order, maxes={"_last": level}, seq=None,
                          target_rows=target_rows)
    return (filled.withColumn("quantity", F.col("P") - F.coalesce(F.col("_last.P"), F.lit(0)))
            .drop("_last", "P", "_chunk"))


__all__ = ["ledger", "LEDGER_ORDER", "ARRIVAL_ORDER", "RECEIPT", "ORDER"]
