"""Mergeable summaries for cheap counting at scale.

* Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``):
  partial sketches are merged map-side and across tasks. Small sets stay in
  the sketch's exact list/set mode, so counts up to a few hundred are exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# log2 of the number of HLL buckets: relative standard error about 0.8%.
DEFAULT_LG_K = 14


def approx_distinct(col: Column | str, lg_k: int = DEFAULT_LG_K) -> Column:
    """Estimated number of distinct non-null values (aggregate expression)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def approx_distinct_with_null(col: Column | str, lg_k: int = DEFAULT_LG_K) -> Column:
    """Like :func:`approx_distinct`, with null counted as one more value when present."""
    c = F.col(col) if isinstance(col, str) else col
    return approx_distinct(c, lg_k) + F.max(c.isNull()).cast("bigint")
