"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("stat_files", "name_caches", "player_registry", "stored_documents", "stored_counters")


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v.quantize(Decimal("0.0001"))
    if isinstance(v, float):
        return round(v, 6)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duckdb_rows(sql: str, data_dir) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def assert_same(df, sql: str, data_dir, ordered: bool = False) -> None:
    cols, expected = duckdb_rows(sql, data_dir)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of(df)
    if ordered:
        assert got == expected
    else:
        diff_extra = Counter(got) - Counter(expected)
        diff_missing = Counter(expected) - Counter(got)
        assert not diff_extra and not diff_missing, (list(diff_extra)[:5], list(diff_missing)[:5])
