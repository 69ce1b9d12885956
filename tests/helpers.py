"""Small frames built inside tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

EVENTS = (
    "seq BIGINT, unix_time BIGINT, category_id BIGINT, ip STRING, event STRING, "
    "timestamp TIMESTAMP"
)
# 2024-01-01 00:00 UTC, a boundary of every window used in the tests.
BASE = 1_704_067_200
UTC = dt.timezone.utc


def ts(seconds: float) -> dt.datetime:
    """A timestamp ``seconds`` after BASE."""
    return dt.datetime.fromtimestamp(BASE + seconds, tz=UTC)


def events(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (seq, unix_time offset or None, category_id, ip, event, arrival offset)."""
    out = []
    for seq, t, cat, ip, ev, arrival in rows:
        out.append((seq, None if t is None else BASE + t, cat, ip, ev, ts(arrival)))
    return spark.createDataFrame(out, EVENTS)


def gap_events(spark: SparkSession, spec: str, ip: str = "a") -> DataFrame:
    """Events from a compact spec such as 'c0 v10 v300': c = click, v = view.

    ``seq`` follows the order written; all rows share one arrival time.
    """
    rows = []
    for i, tok in enumerate(spec.split()):
        kind = {"c": "click", "v": "view"}[tok[0]]
        rows.append((i, int(tok[1:]), 1, ip, kind, 0))
    return events(spark, rows)


def planned(spark: SparkSession, job) -> str:
    """The physical plan of what ``job()`` returns, with a shuffle that is used again written out once."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return job()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
