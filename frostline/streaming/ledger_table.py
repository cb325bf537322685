"""A stock ledger in event order, kept as a table that new movements extend or correct.

An update finds the earliest day that its new movements touch, takes the
balances at the end of the day before, and computes that day and the later ones
again with the parallel ledger. The table therefore holds the same rows however
the movements were split into batches, and replayed records change nothing.

The days are first written aside in full, then put into the table by overwriting
their partitions. Where a run fails in between, its repetition finds them ready and
overwrites the same partitions again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.events import utc_day
from frostline.operators.ledger import ledger
from frostline.session import materialize
from frostline.sources.tables import date, exists, read_table, replace_days

MOVEMENT_KEY = ["kind", "msg_partition", "msg_offset", "slot"]
LEDGER_SCHEMA = ("warehouse_id int, vaccine_id int, kind int, slot int, msg_partition int, msg_offset bigint, "
                 "msg_time timestamp, ts timestamp, timestamp string, delta bigint, quantity bigint, skipped boolean")
CLOSING_SCHEMA = "warehouse_id int, balance bigint"
COLUMNS = [field.split()[0] for field in LEDGER_SCHEMA.split(", ")]


class LedgerTable:
    """The ledger under ``root``, its days being those of the first column of ``order``; one job at a time writes it."""

    def __init__(self, spark: SparkSession, root: str, order: list[str]):
        self.spark, self.root, self.order = spark, root, order

    def rows(self, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        """Ledger rows with their ``event_date``, optionally of some days only."""
        return read_table(self.spark, f"{self.root}/ledger", first, last, LEDGER_SCHEMA)

    def _ready(self, batch_id: int) -> DataFrame | None:
        """The days that an earlier attempt at this batch has written aside."""
        if not exists(self.spark, f"{self.root}/next/_SUCCESS"):
            return None
        days = self.spark.read.schema(f"{LEDGER_SCHEMA}, event_date date, changed boolean, batch_id bigint").parquet(f"{self.root}/next")
        return None if days.filter(F.col("batch_id") == batch_id).isEmpty() else days

    def update(self, movements: DataFrame, batch_id: int) -> DataFrame | None:
        """Take in ``movements`` and return the rows that are new or have another balance.

        None if all of them were known. A repeated batch gives the same table and the same rows.
        """
        days = self._ready(batch_id)
        if days is None:
            if not self._prepare(movements, batch_id):
                return None
            days = self._ready(batch_id)
        replace_days(days.select(*COLUMNS, "event_date"), f"{self.root}/ledger")
        closings = days.groupBy("warehouse_id", "event_date").agg(F.max_by("quantity", F.struct(*self.order)).alias("balance"))
        replace_days(closings, f"{self.root}/closings")
        return days.filter("changed").select(*COLUMNS, "event_date")

    def _prepare(self, movements: DataFrame, batch_id: int) -> bool:
        """Write aside all days from the first one that changes; False if none does."""
        new = materialize(movements.withColumn("event_date", utc_day(F.col(self.order[0]))).dropDuplicates(MOVEMENT_KEY))
        span = lambda rows: rows.agg(F.min("event_date"), F.max("event_date")).first()
        first, last = span(new)
        if first is not None:
            new = materialize(new.join(self.rows(first, last).select(*MOVEMENT_KEY), MOVEMENT_KEY, "left_anti"))
            first, _ = span(new)
        if first is None:
            return False
        opening = read_table(self.spark, f"{self.root}/closings", schema=CLOSING_SCHEMA).filter(F.col("event_date") < date(first)).groupBy(
            "warehouse_id").agg(F.max_by("balance", "event_date").alias("balance"))
        before = self.rows(first)
        found = ledger(before.select(*new.columns).unionByName(new), order=self.order, opening=opening)
        same = before.select(*MOVEMENT_KEY, F.struct("quantity", "skipped").alias("_before"))
        (found.join(same, MOVEMENT_KEY, "left")
         .withColumn("changed", ~F.col("_before").eqNullSafe(F.struct("quantity", "skipped")))
         .select(*COLUMNS, "event_date", "changed", F.lit(batch_id).cast("bigint").alias("batch_id"))
         .write.mode("overwrite").parquet(f"{self.root}/next"))
        return True
