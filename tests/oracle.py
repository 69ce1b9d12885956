"""Compare a Spark result with the same result stated in SQL for DuckDB."""

from __future__ import annotations

import os

import duckdb
import pandas as pd

TABLES = ("click_events", "topic_messages", "log_lines", "block_list",
          "block_updates", "ip_labels", "events")


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.map(lambda v: tuple(v) if isinstance(v, (list,)) else v)
    return out


def same_rows(spark_df, sql: str, data_dir: str, float_cols=()) -> None:
    """Assert the two results hold the same multiset of rows."""
    got = _normal(spark_df.toPandas())
    want = _normal(duck(sql, data_dir))
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(got.columns)
    key = lambda d: d.sort_values(cols, na_position="first", kind="mergesort").reset_index(drop=True)
    g, w = key(got), key(want)
    for c in cols:
        if c in float_cols:
            pd.testing.assert_series_equal(g[c].astype(float), w[c].astype(float),
                                           check_names=False, rtol=1e-9)
        else:
            gs = g[c].astype(object).where(g[c].notna(), None)
            ws = w[c].astype(object).where(w[c].notna(), None)
            bad = [(i, a, b) for i, (a, b) in enumerate(zip(gs, ws)) if not (a == b or (a is None and b is None))]
            assert not bad, (c, bad[:5])
