"""Row-set comparison between Spark results and reference SQL results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

FEED_TABLES = ("sensor_feed", "order_feed", "factory_feed", "routes")


class Rows:
    """Reference rows with their column names, nulls kept apart from NaN."""

    def __init__(self, columns: list[str], records: list[dict]):
        self.columns = columns
        self.records = records

    def __len__(self) -> int:
        return len(self.records)


def duckdb_rows(sql: str, data_dir: str) -> Rows:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    table = con.execute(sql).to_arrow_table()
    return Rows(table.column_names, table.to_pylist())


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(v) + 0.0
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.to_pydatetime()
    if isinstance(v, dt.date):
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def normalise(rows, columns) -> list:
    out = []
    for r in rows:
        out.append(tuple(_norm(r[c]) for c in columns))
    return out


def spark_records(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def pandas_records(pdf: pd.DataFrame) -> list[dict]:
    recs = []
    for row in pdf.itertuples(index=False):
        recs.append(dict(zip(pdf.columns, row)))
    return recs


def _key(t):
    def k(x):
        if isinstance(x, float):
            return (False, "float", f"{round(x, 4):.4f}")
        return (x is None, str(type(x)), str(x))
    return tuple(k(x) for x in t)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected, ordered: bool = False, columns=None) -> None:
    columns = columns or list(expected.columns)
    got = normalise(spark_records(spark_df), columns)
    records = expected.records if isinstance(expected, Rows) else pandas_records(expected)
    want = normalise(records, columns)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _same(g, w)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def rows_of(df, cols) -> list[tuple]:
    """A DataFrame's rows over some columns, sorted with nulls first."""
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=lambda t: [(v is not None, v) for v in t])
