"""Warehouse balances held in a stream's state, with movements applied in order of arrival.

Movements wait in the state, in slots of arrival time. Once both feeds have passed a
slot's end, a timer applies its movements in order and releases them with their
balances; a task therefore holds one slot of one warehouse, however large a batch is.
How the feeds were cut into batches makes no difference as long as records lie no
further out of order than the stream's lateness. One that comes later still is applied
when it arrives.

Balances live in the stream's checkpoint. Movements that still wait can be read from
there as well (:func:`open_changes`), so a report never ends before the last record.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StatefulProcessor

from frostline.functions.schemas import ORDER

MOVEMENT = {"vaccine_id": "int", "kind": "int", "slot": "int", "msg_partition": "int", "msg_offset": "bigint",
            "arrived": "bigint", "happened": "bigint", "timestamp": "string", "delta": "bigint"}
ROWS = "rows array<struct<" + ", ".join(f"{name}: {kind}" for name, kind in MOVEMENT.items()) + ">>"
ACCOUNT = "balance bigint, movements bigint, first_day int, days array<struct<day: int, requested: bigint, closing: bigint>>"
APPLIED = ("warehouse_id int, " + ", ".join(f"`{name}` {kind}" for name, kind in MOVEMENT.items())
           + ", quantity bigint, skipped boolean, movements bigint, history array<bigint>")
CHANGE_SCHEMA = ("warehouse_id int, vaccine_id int, kind int, slot int, msg_partition int, msg_offset bigint, msg_time timestamp, "
                 "ts timestamp, timestamp string, delta bigint, quantity bigint, skipped boolean, movements bigint, history array<bigint>")

WINDOW_DAYS = 7
DAYS_KEPT = 30  # of totals per warehouse; a movement later than that gets no history
DAY = 86_400_000_000
NEW_ACCOUNT = (0, 0, None, [])
HELD_ROWS = 100_000  # movements in memory before they go into the state


def _history(day: int, first_day: int | None, days: dict[int, tuple[int, int]]) -> list[int] | None:
    """Units requested and closing balance of each of the seven days before ``day``; None if they are not all known."""
    start = day - WINDOW_DAYS
    if first_day is None or start < first_day:
        return None
    before = [d for d in days if d <= start]
    if not before:
        return None
    closing, found = days[max(before)][1], []
    for d in range(start, day):
        requested, closing = days.get(d, (0, closing))
        found += [requested, closing]
    return found


def apply_movements(warehouse: int, rows: list[tuple], account: tuple) -> tuple[pd.DataFrame, tuple]:
    """The movements (fields as in MOVEMENT) with the balance after each, and the account after all of them.

    A receipt adds its units. An order takes its own unless the balance is exactly 0.
    """
    balance, count, first_day, known = account
    days = {day: (requested, closing) for day, requested, closing in known}
    out = []
    for row in sorted(rows, key=lambda r: (r[5], r[1], r[3], r[4], r[2])):
        day, order = row[6] // DAY, row[1] == ORDER
        skipped = order and balance == 0
        history = _history(day, first_day, days)
        balance, count = balance + (0 if skipped else row[8]), count + 1
        first_day = day if first_day is None else min(day, first_day)
        days[day] = (days.get(day, (0, 0))[0] - (row[8] if order else 0), balance)
        out.append((warehouse, *row, balance, skipped, count, history))
    kept = [(day, *days[day]) for day in sorted(days)[-DAYS_KEPT:]]
    names = ["warehouse_id", *MOVEMENT, "quantity", "skipped", "movements", "history"]
    return pd.DataFrame(out, columns=names), (balance, count, first_day, kept)


class Balances(StatefulProcessor):
    """One account per warehouse, and its movements until their slot of ``period`` seconds is complete."""

    def __init__(self, period: int):
        self.period = 1000 * period

    def init(self, handle) -> None:
        self.handle = handle
        self.account = handle.getValueState("account", ACCOUNT)
        self.waiting = handle.getMapState("waiting", "slot bigint, part int", ROWS)
        self.parts = handle.getMapState("parts", "slot bigint", "parts int")

    def handleInputRows(self, key, rows, timerValues):
        held, count = defaultdict(list), 0
        for chunk in rows:
            for row in chunk[list(MOVEMENT)].itertuples(index=False, name=None):
                held[row[5] // (1000 * self.period)].append(row)
            count += len(chunk)
            if count >= HELD_ROWS:
                self._keep(held)
                held, count = defaultdict(list), 0
        self._keep(held)
        return iter(())

    def _keep(self, held: dict[int, list[tuple]]) -> None:
        """Add movements to the state by slot. Each slot costs a few calls, so they come many at a time."""
        for slot, rows in held.items():
            part = self.parts.getValue((slot,))[0] if self.parts.containsKey((slot,)) else 0
            self.waiting.updateValue((slot, part), (rows,))
            self.parts.updateValue((slot,), (part + 1,))
            if not part:
                self.handle.registerTimer((slot + 1) * self.period)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        slot = expiredTimerInfo.getExpiryTimeInMs() // self.period - 1
        rows = []
        for part in range(self.parts.getValue((slot,))[0]):
            rows += self.waiting.getValue((slot, part))[0]
            self.waiting.removeKey((slot, part))
        self.parts.removeKey((slot,))
        applied, account = apply_movements(key[0], rows, self.account.get() if self.account.exists() else NEW_ACCOUNT)
        self.account.update(account)
        yield applied

    def close(self) -> None:
        pass


def _changes(applied: DataFrame) -> DataFrame:
    return applied.select(*[{"msg_time": F.timestamp_micros("arrived"), "ts": F.timestamp_micros("happened")}.get(c, F.col(c)).alias(c)
                            for c in (field.split()[0] for field in CHANGE_SCHEMA.split(", "))])


def balance_changes(movements: DataFrame, period: int) -> DataFrame:
    """A stream of movements as balance changes (CHANGE_SCHEMA), released in order of arrival.

    ``movements`` carry a watermark on ``msg_time``. It drives the timers alone: the column
    goes on as a plain number, so Spark drops no late record.
    """
    rows = movements.select("warehouse_id", *[{"arrived": F.unix_micros("msg_time"), "happened": F.unix_micros("ts")}.get(
        c, F.col(c)).cast(kind).alias(c) for c, kind in MOVEMENT.items()])
    once = rows.dropDuplicates(["kind", "msg_partition", "msg_offset", "slot"])
    return _changes(once.groupBy("warehouse_id").transformWithStateInPandas(Balances(period), APPLIED, "append", "eventTime"))


def open_changes(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Balance changes of the movements that still wait in a stopped stream's checkpoint."""
    state = lambda name: spark.read.format("statestore").option("path", checkpoint).option("stateVarName", name).load()
    waiting = state("waiting").select("key.warehouse_id", F.inline("user_map_value.rows"))
    accounts = state("account").select("key.warehouse_id", F.struct("value.*").alias("account"))

    def apply(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        held = rows["account"].iloc[0]
        account = NEW_ACCOUNT if held is None else (
            held["balance"], held["movements"], held["first_day"], [tuple(d.values()) for d in held["days"]])
        return apply_movements(int(key[0]), list(rows[list(MOVEMENT)].itertuples(index=False, name=None)), account)[0]

    return _changes(waiting.join(accounts, "warehouse_id", "left").groupBy("warehouse_id").applyInPandas(apply, APPLIED))
