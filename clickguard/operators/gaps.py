"""Click-to-view gaps and the gap rule.

A view's gap is its ``unix_time`` minus that of the same address's latest
click at or before it in ``(unix_time, seq)`` order. A click is not used up
by a view; a newer click replaces it. Events with a null ``unix_time`` take
no part in gaps.

Scope: gaps are computed within ``(ip, *scope)`` groups. With an empty scope
the group is an address's whole history, which for a hot address (a carrier
NAT sending a tenth of all traffic) would land in one task. In that case the
history is cut into time buckets of ``unix_time``: each bucket is handled by
its own task, and the latest click of all earlier buckets is carried into it
from a small per-bucket summary (one row per address and bucket), so no task
ever holds more than one bucket of one address.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clickguard.config import DEFAULTS
from clickguard.operators.events import in_slices

# Bucket length, in seconds of client time, for whole-history gaps.
DEFAULT_GAP_BUCKET_SECONDS = 60
# Groups for an address's events without a time, and sequence numbers in a
# group of those at time zero.
ZERO_PARTS = 1024
ZERO_SPAN = 100_000


def _click_time() -> F.Column:
    """``unix_time`` of a click, null for other events.

    Over rows ordered by (unix_time, seq), the largest click time so far is
    the time of the latest click, so a plain numeric max (hash-aggregated,
    code-generated) is enough.
    """
    return F.when(F.col("event") == "click", F.col("unix_time"))


def _parted(events: DataFrame, scope: list[str], bucket_seconds: int | None) -> tuple[DataFrame, list[str]]:
    """The events with the columns that make up their group, and these columns' names."""
    # Rows with a null time are not filtered out up front: they sort first in
    # their group and carry no click time, so they change no gap, and leaving
    # the input untouched lets several rules share one scan and one
    # de-duplication. Views without a time are dropped from the output.
    timed = events.select("seq", "ip", *scope, "unix_time", "event")
    if bucket_seconds is None:
        return timed, ["ip", *scope]
    time = F.col("unix_time")
    # Broken clocks send no time at all or zero, so these would fill one
    # bucket each. Events without a time change no gap and may lie in any
    # group; those at zero are cut by sequence number, which keeps them in
    # order, before the rest of their bucket.
    timed = timed.withColumn("_bucket", time - F.pmod(time, F.lit(bucket_seconds))).withColumn(
        "_part", F.when(time.isNull(), F.pmod(F.xxhash64("seq"), F.lit(ZERO_PARTS)))
        .when(time == 0, F.floor(F.col("seq") / ZERO_SPAN)).otherwise(F.lit(2**62)))
    return timed, ["ip", *scope, "_bucket", "_part"]


def _earlier_groups(scope: list[str]) -> WindowSpec:
    """The groups of an address before the current one."""
    return Window.partitionBy("ip", *scope).orderBy("_bucket", "_part").rowsBetween(
        Window.unboundedPreceding, -1)


def _with_click(rows: DataFrame, group: list[str]) -> DataFrame:
    """Adds ``_click``, the time of the latest click of the group up to each row."""
    running = Window.partitionBy(*group).orderBy("unix_time", "seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return rows.withColumn("_click", F.max(_click_time()).over(running))


def _latest_clicks(events: DataFrame, scope: list[str], bucket_seconds: int | None) -> DataFrame:
    """All events with the time of the latest click up to each, ``_click``.

    Clicks carried into a time bucket are rows of their own, marked ``_carried``.
    """
    timed, group = _parted(events, scope, bucket_seconds)
    prepared = timed.withColumn("_carried", F.lit(False))
    if bucket_seconds is not None:
        latest_in_bucket = timed.groupBy(*group).agg(F.max(_click_time()).alias("_last"))
        carried = (
            latest_in_bucket.select(*group, F.max("_last").over(_earlier_groups(scope)).alias("_c"))
            .where(F.col("_c").isNotNull())
            .select(
                F.lit(None).cast("bigint").alias("seq"),
                "ip",
                *scope,
                F.col("_c").alias("unix_time"),
                F.lit("click").alias("event"),
                "_bucket",
                "_part",
                F.lit(True).alias("_carried"),
            )
        )
        prepared = prepared.unionByName(carried)
    return _with_click(prepared, group)


def _timed_view() -> F.Column:
    return (F.col("event") == "view") & F.col("unix_time").isNotNull()


def click_view_gaps(
    events: DataFrame,
    scope: Sequence[str] = (),
    bucket_seconds: int | None = DEFAULT_GAP_BUCKET_SECONDS,
) -> DataFrame:
    """Every view with a non-null time, with its latest earlier click and gap.

    ``events`` needs ``seq, ip, unix_time, event`` and the ``scope`` columns.
    Returns ``seq, ip, *scope, unix_time, click_time, gap``; ``click_time``
    and ``gap`` are null when no click precedes the view in its group.
    ``bucket_seconds=None`` computes each group in one task, which is right
    when the scope already bounds the group (a slice or a window).
    """
    scope = list(scope)
    return _latest_clicks(events, scope, bucket_seconds).where(_timed_view() & ~F.col("_carried")).select(
        "seq",
        "ip",
        *scope,
        "unix_time",
        F.col("_click").alias("click_time"),
        (F.col("unix_time") - F.col("_click")).alias("gap"),
    )


def max_gaps(
    events: DataFrame,
    scope: Sequence[str] = (),
    bucket_seconds: int | None = DEFAULT_GAP_BUCKET_SECONDS,
) -> DataFrame:
    """Largest gap per (ip, *scope) among all groups that have events.

    Groups whose views have no earlier click, or that hold only clicks, only
    views or only null times, get a null ``max_gap``.
    """
    scope = list(scope)
    timed, group = _parted(events, scope, bucket_seconds)
    # All events pass the window, so each group gets a row from the same pass.
    gap = F.when(_timed_view(), F.col("unix_time") - F.col("_click")).alias("_gap")
    clicked = _with_click(timed, group)
    if bucket_seconds is None:
        return clicked.select(*group, gap).groupBy(*group).agg(F.max("_gap").alias("max_gap"))
    # Views before a bucket's first click follow the latest click of the buckets
    # before it. The last of them has the largest gap, so one row for each bucket
    # tells all that its address's largest gap needs.
    buckets = clicked.groupBy(*group).agg(
        F.max(gap).alias("_gap"),
        F.max(F.when(_timed_view() & F.col("_click").isNull(), F.col("unix_time"))).alias("_unclicked"),
        F.max("_click").alias("_last"),
    )
    over = F.col("_unclicked") - F.max("_last").over(_earlier_groups(scope))
    return buckets.select("ip", *scope, F.greatest("_gap", over).alias("_gap")).groupBy("ip", *scope).agg(
        F.max("_gap").alias("max_gap"))


def gap_verdict(max_gap: F.Column, max_gap_seconds: int = DEFAULTS.max_gap_seconds) -> F.Column:
    """Flag when there is no click-view pair or the largest gap is over the limit."""
    return max_gap.isNull() | (max_gap > max_gap_seconds)


def gap_rule(
    events: DataFrame,
    max_gap_seconds: int = DEFAULTS.max_gap_seconds,
    bucket_seconds: int | None = DEFAULT_GAP_BUCKET_SECONDS,
) -> DataFrame:
    """Whole-history gap rule: ``ip, max_gap, flagged`` for every address."""
    return max_gaps(events, (), bucket_seconds).select(
        "ip", "max_gap", gap_verdict(F.col("max_gap"), max_gap_seconds).alias("flagged")
    )


def slice_gap_rule(
    events: DataFrame,
    max_gap_seconds: int = DEFAULTS.max_gap_seconds,
    slice_seconds: int = DEFAULTS.slide_seconds,
) -> DataFrame:
    """Gap rule within each (ip, arrival slice): ``ip, s_us, max_gap, flagged``.

    ``events`` needs ``timestamp`` or ``s_us`` besides the gap columns; ``s_us`` is the
    slice start in epoch microseconds. A slice bounds its group, so each is
    ordered in one task.
    """
    return max_gaps(in_slices(events, slice_seconds), ["s_us"], bucket_seconds=None).select(
        "ip", "s_us", "max_gap",
        gap_verdict(F.col("max_gap"), max_gap_seconds).alias("flagged"),
    )
