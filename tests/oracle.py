"""Compare a Spark result with a DuckDB restatement over the same raw tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, f"{x:.5e}" if isinstance(x, float) else str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(spark_df, sql: str, folder: str, rel: float = 1e-7) -> None:
    cols, expected = duck(sql, folder)
    got_df = spark_df.select(*cols)
    got = normalized(tuple(r) for r in got_df.collect())
    exp = normalized(expected)
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} duckdb {len(exp)}"
    for a, b in zip(got, exp):
        for c, x, y in zip(cols, a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), f"{c}: {x} != {y} in {a} vs {b}"
            else:
                assert x == y, f"{c}: {x!r} != {y!r} in {a} vs {b}"
