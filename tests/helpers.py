"""Comparison of Spark results with DuckDB results, ignoring row order."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("checkins", "cities", "posts", "word_lists", "checkin_dump", "post_dump")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _spark_normal(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, (T.TimestampNTZType, T.DateType)):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    df = _spark_normal(df)
    return df.columns, [tuple(_plain(v) for v in r) for r in df.collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols, types = rel.columns, [str(t) for t in rel.types]
    exprs = []
    for c, t in zip(cols, types):
        q = f'"{c}"'
        if t.startswith("TIMESTAMP WITH TIME ZONE"):
            exprs.append(f"epoch_us({q}) AS {q}")
        elif t.startswith("TIMESTAMP") or t == "DATE":
            exprs.append(f"CAST({q} AS VARCHAR) AS {q}")
        else:
            exprs.append(q)
    con.execute(f"CREATE OR REPLACE TEMP VIEW _q AS {sql}")
    rows = con.execute(f"SELECT {', '.join(exprs)} FROM _q").fetchall()
    return cols, [tuple(_plain(v) for v in r) for r in rows]


def _plain(v):
    if isinstance(v, list):
        return tuple(_plain(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):.6f}"))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def assert_same(left: list[tuple], right: list[tuple], columns: list[str], rel: float = 1e-9, abs_: float = 1e-9) -> None:
    assert len(left) == len(right), f"row counts differ: {len(left)} != {len(right)}"
    a = sorted(left, key=_key)
    b = sorted(right, key=_key)
    for ra, rb in zip(a, b):
        for name, x, y in zip(columns, ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_), f"{name}: {x} != {y} in {ra} vs {rb}"
            elif isinstance(y, float) and isinstance(x, int):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_), f"{name}: {x} != {y}"
            else:
                assert x == y, f"{name}: {x!r} != {y!r} in\n{ra}\n{rb}"
