"""Cold-chain rule checks and vehicle metrics over decoded sensor readings."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.events import utc_day
from frostline.operators.scan import running_scan
from frostline.session import materialize


@dataclass(frozen=True)
class Limits:
    """Cold-chain limits: temperature within [low, high], humidity and radiation below their limits."""
    low_temperature: float = 2.0
    high_temperature: float = 8.0
    humidity: float = 55.0
    radiation: float = 1380.0


def violation(limits: Limits = Limits()) -> Column:
    """True when any limit is broken; a comparison with null is not a breach.

    Spark orders NaN above every number, so a NaN measurement breaks its
    upper limit.
    """
    checks = [F.col("temperature") < limits.low_temperature,
              F.col("temperature") > limits.high_temperature,
              F.col("humidity") >= limits.humidity,
              F.col("radiation") >= limits.radiation]
    flag = F.lit(False)
    for check in checks:
        flag = flag | F.coalesce(check, F.lit(False))
    return flag


def flag_violations(readings: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Add ``violation_flag`` to every reading; no row is dropped."""
    return readings.withColumn("violation_flag", violation(limits))


def violation_status(flagged: DataFrame) -> DataFrame:
    """Label readings RED/GREEN with display text WARNING/NORMAL."""
    red = F.col("violation_flag") == F.lit(True)
    return (flagged.withColumn("violation_status", F.when(red, "RED").otherwise("GREEN"))
            .withColumn("display", F.when(red, "WARNING").otherwise("NORMAL")))


def latest_time(df: DataFrame, ts_col: str = "ts") -> dt.datetime:
    """Largest non-null event time: the default 'now' of the dashboard panels.

    Without any event time it is 1970, so that panels over an empty feed are empty.
    A single max aggregate; Parquet statistics and partial aggregation keep it cheap.
    """
    return df.agg(F.max(ts_col)).first()[0] or dt.datetime(1970, 1, 2)


def _date_bound(df: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    # On an event-date partitioned table, the same bound on event_date prunes partitions.
    # Spark takes the date, in the session's time zone, as it did when the table was written.
    if "event_date" not in df.columns:
        return df
    if start is not None:
        df = df.filter(F.col("event_date") >= F.to_date(F.lit(start)))
    if end is not None:
        df = df.filter(F.col("event_date") <= F.to_date(F.lit(end)))
    return df


def trailing(df: DataFrame, lookback: dt.timedelta, as_of: dt.datetime, ts_col: str = "ts") -> DataFrame:
    """Rows with ``ts >= as_of - lookback``: inclusive, no upper bound, null times out."""
    return _date_bound(df, as_of - lookback, None).filter(F.col(ts_col) >= F.lit(as_of - lookback))


def time_range(df: DataFrame, start: dt.datetime, end: dt.datetime, ts_col: str = "ts") -> DataFrame:
    """Rows with ``start <= ts < end``; null times are out."""
    return _date_bound(df, start, end).filter((F.col(ts_col) >= F.lit(start)) & (F.col(ts_col) < F.lit(end)))


def vehicle_status(flagged: DataFrame, as_of: dt.datetime,
                   lookback: dt.timedelta = dt.timedelta(seconds=7)) -> DataFrame:
    """The vehicle status panel: every recent reading with its status, oldest first."""
    recent = violation_status(trailing(flagged, lookback, as_of))
    return (recent.select("ts", "vehicle_id", "temperature", "humidity", "radiation", "violation_status")
            .orderBy(F.col("ts").asc(), F.col("vehicle_id").asc_nulls_first()))


def _identified(flagged: DataFrame) -> DataFrame:
    return flagged.filter(F.col("vehicle_id").isNotNull() & F.col("ts").isNotNull())


def violations_by_vehicle_day(flagged: DataFrame) -> DataFrame:
    """Readings, violations and violation share per vehicle and UTC day."""
    return (_identified(flagged).withColumn("day", utc_day(F.col("ts")))
            .groupBy("vehicle_id", "day")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(F.col("violation_flag")).alias("violations"))
            .withColumn("violation_share", F.col("violations").cast("double") / F.col("readings")))


def violation_counts_per_minute(flagged: DataFrame, width: str = "1 minute") -> DataFrame:
    """Readings and violations per vehicle in tumbling event-time windows."""
    return (_identified(flagged)
            .groupBy("vehicle_id", F.window("ts", width).alias("w"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(F.col("violation_flag")).alias("violations"))
            .select("vehicle_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "readings", "violations"))


def _finite(c: str) -> Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


def vehicle_excursions(flagged: DataFrame, target_rows: int = 1_000_000) -> DataFrame:
    """Maximal runs of consecutive violating readings per vehicle.

    Runs are islands in the per-vehicle reading order: the row number minus
    the running count of violating rows is constant within a run. Both come
    from the distributed scan, so a hot vehicle is cut into time chunks
    instead of being sorted in one task; runs are then one aggregate. The
    narrow scan input is checkpointed so the messages are decoded once.
    """
    order = ["ts", "msg_partition", "msg_offset"]
    flag = F.coalesce(F.col("violation_flag"), F.lit(False))
    # The scan reads its input twice (chunk sizing, then the scan): decode once.
    base = materialize(_identified(flagged).select("vehicle_id", *order, "temperature", "violation_flag"))
    scanned = running_scan(base, ["vehicle_id"], order, sums={"_hot": flag.cast("long")}, target_rows=target_rows)
    first = F.struct(*[F.col(c) for c in order])
    return (scanned.filter(flag).withColumn("_run", F.col("seq") - F.col("_hot"))
            .groupBy("vehicle_id", "_run")
            .agg(F.min(first).alias("first"), F.max("ts").alias("end_ts"),
                 F.count(F.lit(1)).alias("readings"),
                 F.min(_finite("temperature")).alias("min_temperature"),
                 F.max(_finite("temperature")).alias("max_temperature"))
            .select("vehicle_id", F.col("first.msg_partition").alias("start_partition"),
                    F.col("first.msg_offset").alias("start_offset"),
                    F.col("first.ts").alias("start_ts"), "end_ts", "readings",
                    "min_temperature", "max_temperature"))


def latest_vehicle_reading(flagged: DataFrame) -> DataFrame:
    """Each vehicle's latest reading by (ts, msg_time, msg_partition, msg_offset).

    ``max_by`` over a struct key is a hash aggregate with map-side partial
    aggregation, so a hot vehicle is reduced before the shuffle.
    """
    order = F.struct("ts", "msg_time", "msg_partition", "msg_offset")
    cols = ["ts", "temperature", "humidity", "radiation", "speed", "latitude", "longitude",
            "violation_flag"]
    return (_identified(flagged).groupBy("vehicle_id")
            .agg(F.max_by(F.struct(*cols), order).alias("r"))
            .select("vehicle_id", *[F.col(f"r.{c}").alias(c) for c in cols]))


def sensor_stats_by_vehicle_day(readings: DataFrame) -> DataFrame:
    """Daily temperature, humidity and radiation summary per vehicle (NaN ignored)."""
    return (_identified(readings).withColumn("day", utc_day(F.col("ts")))
            .groupBy("vehicle_id", "day")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.min(_finite("temperature")).alias("min_temperature"),
                 F.max(_finite("temperature")).alias("max_temperature"),
                 F.avg(_finite("temperature")).alias("avg_temperature"),
                 F.avg(_finite("humidity")).alias("avg_humidity"),
                 F.max(_finite("radiation")).alias("max_radiation")))


def approx_temperature_percentiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 95th and 99th percentile temperature per vehicle from a quantile sketch.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group with rank
    error 1/accuracy, merged map-side, so a hot vehicle never gathers its
    readings in one place.
    """
    temps = readings.filter(F.col("vehicle_id").isNotNull() & F.col("temperature").isNotNull()
                            & ~F.isnan("temperature"))
    q = F.percentile_approx("temperature", [0.5, 0.95, 0.99], accuracy)
    return (temps.groupBy("vehicle_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("vehicle_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))


def approx_active_vehicles_per_hour(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Readings and a HyperLogLog++ estimate of distinct vehicles per UTC hour."""
    return (_identified(readings).withColumn("hour_start", F.date_trunc("hour", "ts"))
            .groupBy("hour_start")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.greatest(F.approx_count_distinct("vehicle_id", rsd), F.lit(1)).alias("vehicles")))
