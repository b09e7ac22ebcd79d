"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from footfall.schemas import SESSION_ACTIVITY, TOPICS


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in (*TOPICS, SESSION_ACTIVITY, "spots", "erasure_requests"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, float):
        return ("num", None if math.isnan(v) else round(v, 6))
    if isinstance(v, int):
        return ("num", float(v))
    if hasattr(v, "__float__") and not isinstance(v, str):
        return ("num", round(float(v), 6))
    return ("val", v)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    # Timestamps are taken as UTC epoch microseconds, whatever the session time zone.
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampType
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    types = {f.name: isinstance(f.dataType, TimestampType) for f in df.schema.fields}
    rows = []
    for r in df.select(*cols).collect():
        rows.append(tuple(
            (None if v is None else dt.datetime.fromtimestamp(v / 1_000_000, dt.timezone.utc))
            if types[name] else v for name, v in zip(df.columns, r)))
    return df.columns, rows


def assert_same(df, tables_dir: str, sql: str) -> int:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    assert s_cols == list(d_cols), (s_cols, d_cols)
    left, right = normalized(s_rows), normalized(d_rows)
    if left != right:
        only_s = [r for r in left if r not in right][:5]
        only_d = [r for r in right if r not in left][:5]
        raise AssertionError(f"{len(left)} vs {len(right)} rows; spark only {only_s}; "
                             f"duckdb only {only_d}")
    return len(left)
