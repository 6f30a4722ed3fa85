"""Helpers that compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = (
    "song_files",
    "listen_log",
    "next_log",
    "known_users",
    "known_songs",
    "known_artists",
    "known_plays",
    "known_times",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if hasattr(v, "__int__") and not isinstance(v, (int, str, datetime.date)):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def sql_rows(folder: str, sql: str) -> list[tuple]:
    return normalize(duck(folder).execute(sql).fetchall())


def spark_rows(df) -> list[tuple]:
    return normalize([tuple(r) for r in df.collect()])


def assert_same(spark_df, folder: str, sql: str, drop: tuple[str, ...] = ()) -> None:
    if drop:
        spark_df = spark_df.drop(*drop)
    got = spark_rows(spark_df)
    want = sql_rows(folder, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
