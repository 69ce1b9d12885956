"""Time buckets and epoch conversions.

Windows are epoch-aligned and half-open: a row at time t lies in the tumbling
window starting at ``t - (t mod size)``. Arithmetic is done on whole
microseconds (timestamps) or seconds (client times) so that it stays exact
and inside whole-stage code generation; ``pmod`` keeps times before 1970 in
the right bucket.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_US = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_start(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding timestamp ``ts``."""
    us = F.unix_micros(_col(ts))
    size = seconds * _US
    return F.timestamp_micros(us - F.pmod(us, F.lit(size)))


def bucket_start_us(ts: Column | str, seconds: int) -> Column:
    """Like :func:`bucket_start`, as epoch microseconds (a BIGINT)."""
    us = F.unix_micros(_col(ts))
    return us - F.pmod(us, F.lit(seconds * _US))


def epoch_bucket(seconds_col: Column | str, seconds: int) -> Column:
    """Start, in epoch seconds, of the bucket of ``seconds`` holding an epoch-second value."""
    c = _col(seconds_col)
    return c - F.pmod(c, F.lit(seconds))


def is_calendar_time(seconds: Column | str) -> Column:
    """True for epoch seconds in the years 1 to 9999, which timestamps can hold."""
    return _col(seconds).between(-62_135_596_800, 253_402_300_799)


def epoch_millis(ts: Column | str) -> Column:
    """Whole epoch milliseconds of a timestamp."""
    return F.unix_millis(_col(ts))


def as_millis(stamp: Column | str, cutoff: int = 100_000_000_000) -> Column:
    """A block stamp in epoch milliseconds: values below ``cutoff`` are seconds."""
    c = _col(stamp)
    return F.when(c < F.lit(cutoff), c * 1000).otherwise(c)
