"""The request-rate and category-spread rules, tumbling and sliding.

Input is a frame of detector events (see :mod:`clickguard.operators.events`)
with at least ``ip``, ``category_id`` and ``timestamp``. Windows follow the
arrival time ``timestamp``; they are epoch-aligned and half-open.

Sliding windows are not built by expanding events or slices (slide-sized
buckets) into each of their windows (``window / slide`` copies). A window's
counts differ from those of the one before only where a slice enters or leaves,
so :func:`sliding_sums` adds up these changes in order of time, and only windows
over a limit become rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickguard.config import DEFAULTS
from clickguard.functions.time import bucket_start_us
from clickguard.operators.events import in_slices

_US = 1_000_000


def _check_slide(window_seconds: int, slide_seconds: int) -> None:
    if window_seconds % slide_seconds:
        raise ValueError("the window length must be a multiple of the slide")


def _window_bounds(us_col: str, window_seconds: int) -> list:
    return [
        F.timestamp_micros(F.col(us_col)).alias("window_start"),
        F.timestamp_micros(F.col(us_col) + F.lit(window_seconds * _US)).alias("window_end"),
    ]


def window_counts(events: DataFrame, window_seconds: int = DEFAULTS.window_seconds) -> DataFrame:
    """Events per (ip, tumbling window): ``ip, w_us, events``."""
    return events.groupBy(
        "ip", bucket_start_us("timestamp", window_seconds).alias("w_us")
    ).agg(F.count(F.lit(1)).alias("events"))


def window_categories(events: DataFrame, window_seconds: int = DEFAULTS.window_seconds) -> DataFrame:
    """Distinct categories per (ip, tumbling window): ``ip, w_us, categories``.

    Two-level aggregation: first one row per (ip, window, category), which
    also spreads a hot address over its categories, then a count per
    (ip, window). A null category is a group of its own and so counts once.
    """
    visits = distinct_visits_us(events, window_seconds)
    return visits.groupBy("ip", "w_us").agg(F.count(F.lit(1)).alias("categories"))


def distinct_visits_us(events: DataFrame, bucket_seconds: int) -> DataFrame:
    """Distinct (ip, category_id, bucket) with the bucket start in epoch microseconds."""
    return events.select(
        "ip", "category_id", bucket_start_us("timestamp", bucket_seconds).alias("w_us")
    ).distinct()


def sliding_sums(spans: DataFrame, sums: dict[str, str], slide_seconds: int = DEFAULTS.slide_seconds) -> DataFrame:
    """Sums over the rows of ``spans`` that count for each sliding window.

    A row counts for the windows starting from ``first_us`` to ``last_us``. ``sums``
    names a column of whole numbers for each sum. Returns ``ip, w_us`` and the sums,
    for windows whose first sum is positive. Spark applies a limit on the sums before it
    makes a row for each window. Rows are summed in order of time within an address.
    """
    slide_us = slide_seconds * _US
    changes = spans.select("ip", F.inline(F.array(
        F.struct(F.col("first_us").alias("from_us"), *(F.col(c).alias(name) for name, c in sums.items())),
        F.struct((F.col("last_us") + slide_us).alias("from_us"), *((-F.col(c)).alias(name) for name, c in sums.items())),
    )))
    # Changes at the same time are summed together; the last of them has a later one after it.
    by_time = Window.partitionBy("ip").orderBy("from_us")
    steps = changes.select(
        "ip", "from_us", F.lead("from_us").over(by_time).alias("until_us"),
        *(F.sum(name).over(by_time).alias(name) for name in sums))
    held = steps.where((F.col("until_us") > F.col("from_us")) & (F.col(next(iter(sums))) > 0))
    starts = F.sequence(F.col("from_us"), F.col("until_us") - slide_us, F.lit(slide_us))
    return held.select("ip", F.explode(starts).alias("w_us"), *sums)


def slice_spans(
    slices: DataFrame,
    window_seconds: int = DEFAULTS.window_seconds,
    slide_seconds: int = DEFAULTS.slide_seconds,
) -> DataFrame:
    """``slices`` with the first and last window that hold each: ``first_us, last_us``."""
    _check_slide(window_seconds, slide_seconds)
    reach = (window_seconds - slide_seconds) * _US
    return slices.withColumns({"first_us": F.col("s_us") - reach, "last_us": F.col("s_us")})


def request_rate(
    events: DataFrame,
    limit: int = DEFAULTS.request_limit,
    window_seconds: int = DEFAULTS.window_seconds,
    slide_seconds: int | None = None,
) -> DataFrame:
    """Addresses with more than ``limit`` events in a window.

    Tumbling when ``slide_seconds`` is None, else windows start every
    ``slide_seconds``. Returns ``ip, window_start, window_end, events``, one
    row per offending (ip, window).
    """
    if slide_seconds is None:
        counts = window_counts(events, window_seconds)
    else:
        per_slice = events.groupBy(
            "ip", bucket_start_us("timestamp", slide_seconds).alias("s_us")
        ).agg(F.count(F.lit(1)).alias("n"))
        counts = sliding_sums(
            slice_spans(per_slice, window_seconds, slide_seconds), {"events": "n"}, slide_seconds)
    return counts.where(F.col("events") > limit).select(
        "ip", *_window_bounds("w_us", window_seconds), "events"
    )


def distinct_visits(
    events: DataFrame, window_seconds: int = DEFAULTS.window_seconds
) -> DataFrame:
    """Distinct (ip, category_id, tumbling window): ``ip, category_id, window_start, window_end``."""
    return distinct_visits_us(events, window_seconds).select(
        "ip", "category_id", *_window_bounds("w_us", window_seconds)
    )


def distinct_visits_slice(
    events: DataFrame, slice_seconds: int = DEFAULTS.slide_seconds
) -> DataFrame:
    """Distinct (ip, category_id, slice): ``ip, category_id, slice_start``."""
    return distinct_visits_us(events, slice_seconds).select(
        "ip", "category_id", F.timestamp_micros("w_us").alias("slice_start")
    )


def category_spread(
    events: DataFrame,
    limit: int = DEFAULTS.category_limit,
    window_seconds: int = DEFAULTS.window_seconds,
) -> DataFrame:
    """Addresses visiting more than ``limit`` distinct categories in a tumbling window.

    A null category counts as one value. Returns ``ip, window_start,
    window_end, categories``.
    """
    return (
        window_categories(events, window_seconds)
        .where(F.col("categories") > limit)
        .select("ip", *_window_bounds("w_us", window_seconds), "categories")
    )


def category_spread_sliding(
    events: DataFrame,
    limit: int = DEFAULTS.category_limit,
    window_seconds: int = DEFAULTS.window_seconds,
    slide_seconds: int = DEFAULTS.slide_seconds,
) -> DataFrame:
    """The batch-interval form of the category rule.

    Categories are de-duplicated within each slice before windowing, so a
    window counts distinct (slice, category) pairs: one category seen in six
    slices counts six. Returns ``ip, window_start, window_end, pairs``.
    """
    per_slice = (
        distinct_visits_us(events, slide_seconds)
        .groupBy("ip", F.col("w_us").alias("s_us"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = sliding_sums(slice_spans(per_slice, window_seconds, slide_seconds), {"pairs": "n"}, slide_seconds)
    return pairs.where(F.col("pairs") > limit).select(
        "ip", *_window_bounds("w_us", window_seconds), "pairs"
    )


def category_spread_sliding_exact(
    events: DataFrame,
    limit: int = DEFAULTS.category_limit,
    window_seconds: int = DEFAULTS.window_seconds,
    slide_seconds: int = DEFAULTS.slide_seconds,
) -> DataFrame:
    """Truly distinct categories in every sliding window.

    Each distinct (ip, category, slice) covers the windows starting in
    ``[slice - window + slide, slice]``. Ordering the slices of one
    (ip, category) and keeping only the windows not already covered by the
    previous slice counts every (ip, category, window) exactly once, so their sum
    per (ip, window) is the distinct count. Returns ``ip, window_start,
    window_end, categories``.
    """
    _check_slide(window_seconds, slide_seconds)
    slide_us = slide_seconds * _US
    span_us = (window_seconds - slide_seconds) * _US
    visits = distinct_visits_us(events, slide_seconds).withColumnRenamed("w_us", "s_us")
    prev = F.lag("s_us").over(Window.partitionBy("ip", "category_id").orderBy("s_us"))
    first_new = F.when(prev.isNull(), F.col("s_us") - span_us).otherwise(
        F.greatest(F.col("s_us") - span_us, prev + slide_us)
    )
    fresh = visits.select("ip", first_new.alias("first_us"), F.col("s_us").alias("last_us"), F.lit(1).alias("n"))
    counts = sliding_sums(fresh, {"categories": "n"}, slide_seconds)
    return counts.where(F.col("categories") > limit).select(
        "ip", *_window_bounds("w_us", window_seconds), "categories"
    )


def slice_measures(events: DataFrame, slide_seconds: int = DEFAULTS.slide_seconds) -> DataFrame:
    """Events and distinct categories per slice: ``ip, s_us, n, c``.

    One aggregation per (ip, slice, category) feeds both measures.
    """
    per_category = in_slices(events, slide_seconds).groupBy("ip", "s_us", "category_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per_category.groupBy("ip", "s_us").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("c"))


def sliding_measures(
    events: DataFrame,
    window_seconds: int = DEFAULTS.window_seconds,
    slide_seconds: int = DEFAULTS.slide_seconds,
) -> DataFrame:
    """Events and distinct (slice, category) pairs per sliding window: ``ip, w_us, events, pairs``."""
    return sliding_sums(
        slice_spans(slice_measures(events, slide_seconds), window_seconds, slide_seconds),
        {"events": "n", "pairs": "c"}, slide_seconds)


def trailing_measures(
    events: DataFrame,
    window_seconds: int = DEFAULTS.window_seconds,
    slide_seconds: int = DEFAULTS.slide_seconds,
) -> DataFrame:
    """Like :func:`sliding_measures`, only for windows whose last slice has events.

    These suffice to tell whether a count exceeds a limit in any window, and in
    which first: moving a window back to its last slice with events loses none.
    Slices are summed in order of time within an address, which has a bounded
    number of them, and no slice is copied into its windows.
    """
    _check_slide(window_seconds, slide_seconds)
    slices = slice_measures(events, slide_seconds)
    reach = (window_seconds - slide_seconds) * _US
    trailing = Window.partitionBy("ip").orderBy("s_us").rangeBetween(-reach, 0)
    return slices.select(
        "ip", (F.col("s_us") - reach).alias("w_us"),
        F.sum("n").over(trailing).alias("events"), F.sum("c").over(trailing).alias("pairs"))
