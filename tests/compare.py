"""Compare a Spark result with equivalent DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("subscribers", "device_location", "network_voice", "network_data", "complaints",
          "churn_label", "location_history", "network_history", "customer", "orders")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(data_path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(data_path, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"create view {t} as select * from read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    out = []
    for v in row:
        v = _norm(v)
        if isinstance(v, float):
            out.append(("f", float(f"{v:.9g}")))
        elif v is None:
            out.append(("n", ""))
        elif isinstance(v, (dt.date, dt.datetime)):
            out.append(("d", v.isoformat()))
        else:
            out.append((type(v).__name__, v))
    return tuple(out)


def _close(a, b) -> bool:
    a, b = _norm(a), _norm(b)
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_equal(spark_rows, duck_rows) -> tuple[bool, str]:
    """Multiset equality with a relative tolerance on doubles."""
    if len(spark_rows) != len(duck_rows):
        return False, f"row count {len(spark_rows)} != {len(duck_rows)}"
    a = Counter(_key(tuple(r)) for r in spark_rows)
    b = Counter(_key(tuple(r)) for r in duck_rows)
    if a == b:
        return True, ""
    sa = sorted(spark_rows, key=lambda r: repr(_key(tuple(r))))
    sb = sorted(duck_rows, key=lambda r: repr(_key(tuple(r))))
    for x, y in zip(sa, sb):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            return False, f"first difference: spark={tuple(x)} duckdb={tuple(y)}"
    return True, ""


def compare(df, sql: str, data_path: str) -> tuple[bool, str]:
    got = [tuple(r) for r in df.collect()]
    con = duck(data_path)
    try:
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        want = cur.fetchall()
    finally:
        con.close()
    if list(df.columns) != names:
        return False, f"columns {df.columns} != {names}"
    return rows_equal(got, want)
