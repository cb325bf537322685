"""Distributed ordered scans: running sums, running maxima and row numbers per key.

A window ``partitionBy(key).orderBy(...)`` sorts one key's rows in one task,
which a hot key (a vehicle or warehouse holding a large share of the rows)
turns into a straggler. ``running_scan`` computes the same running values in
two levels instead:

1. Each key's rows are cut into time chunks of about ``target_rows`` rows, at
   approximate quantiles of the key's times: a small key is one chunk, a hot
   key is many.
2. Per-chunk totals (one row per chunk) are scanned per key to give each
   chunk its starting offset; this table is small.
3. A window partitioned by (key, chunk) computes the local running values,
   and the offsets are added.

Chunks follow the leading time column, so the chunk order agrees with the
row order; ties on time fall in one chunk and are ordered by the remaining
columns. The input should be materialised (checkpointed or a table) when it
is expensive, as it is read for the statistics and for the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"

# Shares of a key's rows at which its time axis is cut. The outermost ones keep
# stray times apart from the rest.
KNOTS = [0.0001, 0.001, 0.01, *[i / 16 for i in range(1, 16)], 0.99, 0.999, 0.9999]


def add_chunks(df: DataFrame, keys: list[str], time_col: str, target_rows: int = 1_000_000) -> DataFrame:
    """Add ``_chunk``: per key, numbers that rise with time, each for about ``target_rows`` rows.

    The time axis is cut at approximate quantiles, and evenly between them, so
    neither busy periods nor single stray times make a chunk much larger.
    """
    t = F.unix_micros(F.col(time_col))
    bounds = F.concat(F.array(F.min(t)), F.percentile_approx(t, KNOTS), F.array(F.max(t)))
    stats = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), bounds.alias("_bounds"))
             .withColumn("_parts", F.ceil(F.col("_n") / (16 * target_rows))))
    part = sum(((t >= F.get("_bounds", F.lit(i + 1))).cast("int") for i in range(len(KNOTS))), F.lit(0))
    low, high = F.get("_bounds", F.col("_part")), F.get("_bounds", F.col("_part") + 1)
    within = F.floor((t - low) / F.greatest(high - low, F.lit(1)) * F.col("_parts"))
    # One row per key; Spark broadcasts it when small (checked at run time by AQE),
    # otherwise it is a shuffle join, with hot keys split by AQE skew handling.
    return (df.join(stats, keys).withColumn("_part", part)
            .withColumn(CHUNK, F.when(F.col("_n") <= target_rows, 0)
                        .otherwise(F.col("_part") * (F.col("_parts") + 1) + within).cast("long"))
            .drop("_n", "_bounds", "_parts", "_part"))


def running_scan(df: DataFrame, keys: list[str], order: list[str], sums: dict[str, Column] | None = None,
                 maxes: dict[str, Column] | None = None, seq: str | None = "seq",
                 target_rows: int = 1_000_000) -> DataFrame:
    """Add running values per key in ``order`` (inclusive of the current row).

    ``sums`` maps output names to numeric expressions summed over the rows so
    far; ``maxes`` maps names to orderable expressions (nulls ignored) whose
    running maximum is kept; ``seq`` names the 1-based row number. The
    leading ``order`` column must be a non-null timestamp. A ``_chunk``
    column already present is reused.
    """
    sums, maxes = sums or {}, maxes or {}
    if CHUNK not in df.columns:
        df = add_chunks(df, keys, order[0], target_rows)
    tmp = {name: f"_v_{name}" for name in list(sums) + list(maxes)}
    for name, expr in {**sums, **maxes}.items():
        df = df.withColumn(tmp[name], expr)

    per_chunk = [F.count(F.lit(1)).alias("_c_n")]
    per_chunk += [F.sum(tmp[n]).alias(f"_c_{n}") for n in sums]
    per_chunk += [F.max(tmp[n]).alias(f"_c_{n}") for n in maxes]
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = df.groupBy(*keys, CHUNK).agg(*per_chunk).select(
        *keys, CHUNK,
        F.coalesce(F.sum("_c_n").over(before), F.lit(0)).alias("_o_n"),
        *[F.sum(f"_c_{n}").over(before).alias(f"_o_{n}") for n in sums],
        *[F.max(f"_c_{n}").over(before).alias(f"_o_{n}") for n in maxes])

    local = Window.partitionBy(*keys, CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = df.join(offsets, keys + [CHUNK])
    cols = []
    if seq:
        cols.append((F.col("_o_n") + F.row_number().over(
            Window.partitionBy(*keys, CHUNK).orderBy(*order))).alias(seq))
    for n in sums:
        cols.append((F.coalesce(F.col(f"_o_{n}"), F.lit(0)) + F.sum(tmp[n]).over(local)).alias(n))
    for n in maxes:
        cols.append(F.greatest(F.col(f"_o_{n}"), F.max(tmp[n]).over(local)).alias(n))
    drop = list(tmp.values()) + ["_o_n"] + [f"_o_{n}" for n in list(sums) + list(maxes)]
    return out.select("*", *cols).drop(*drop)
