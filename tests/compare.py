"""Helpers to compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os

import duckdb

SOURCE_VIEWS = ["departamento", "ciudad", "tipo_cliente", "estado", "cliente", "sede", "mensajero",
                "servicio", "estado_servicio", "novedad_servicio", "events"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SOURCE_VIEWS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if not isinstance(v, (int, float)) else f"{v:030.6f}")
                 for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, sql: str, folder: str, ordered: bool = False) -> int:
    """Compare a Spark DataFrame with the reference query; return the row count."""
    cols, expected = duck_rows(sql, folder)
    assert list(spark_df.columns) == cols, f"columns differ: {spark_df.columns} vs {cols}"
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"row counts differ: {len(got)} vs {len(exp)}"
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    for i, (g, e) in enumerate(zip(got, exp)):
        assert len(g) == len(e) and all(_close(a, b) for a, b in zip(g, e)), \
            f"row {i} differs:\n spark {g}\n ref   {e}"
    return len(got)
