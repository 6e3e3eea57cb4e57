"""Row-set comparison of a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

RAW_TABLES = ("taxi_trips", "taxi_trips_next", "hail_rides")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``folder`` as views."""
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6) + 0.0
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalized(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False) -> None:
    """The Spark frame and the DuckDB query hold the same rows (and columns)."""
    expected_cur = con.execute(sql)
    expected_cols = [d[0] for d in expected_cur.description]
    expected = normalized(expected_cur.fetchall())
    assert spark_df.columns == expected_cols, (spark_df.columns, expected_cols)
    got = normalized(spark_df.collect())
    if ordered:
        assert got == expected
    else:
        diff_missing = Counter(expected) - Counter(got)
        diff_extra = Counter(got) - Counter(expected)
        assert not diff_missing and not diff_extra, (
            f"missing {list(diff_missing.items())[:5]} extra {list(diff_extra.items())[:5]}"
        )
