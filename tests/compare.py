"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

VIEWS = ["responses", "table_listing", "table_stats", "table_tags", "table_biblio",
         "doi_bibtex", "item_texts", "dataset_props"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9) if abs(value) < 1e12 else float(f"{value:.12g}")
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in df.itertuples(index=False, name=None):
        rows.append(tuple(_norm(v) if not (isinstance(v, float) and math.isnan(v)) else None
                          for v in rec))
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    cols = sdf.columns
    data = [tuple(_norm(r[c].asDict(recursive=True) if hasattr(r[c], "asDict") else r[c])
                  for c in cols) for r in sdf.collect()]
    return cols, sorted(data, key=lambda r: tuple((v is None, str(v)) for v in r))


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    data = [tuple(_norm(v) for v in row) for row in rel.fetchall()]
    return cols, sorted(data, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same(sdf, con, sql: str) -> None:
    s_cols, s_rows = spark_rows(sdf)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: {len(s_rows)} vs {len(d_rows)}"
    for a, b in zip(s_rows, d_rows):
        assert a == b, f"first differing row:\n spark {a}\n duck  {b}"
