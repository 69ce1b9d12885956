"""Top-k per group without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Hash buckets per group for the first ranking pass.
DEFAULT_SPLITS = 64


def top_k_per_group(
    df: DataFrame,
    group: str,
    order: Sequence[Column],
    k: int,
    spread_by: str,
    splits: int = DEFAULT_SPLITS,
) -> DataFrame:
    """The first ``k`` rows of each ``group`` by ``order``, with a 1-based ``rank``.

    ``order`` must be a total order within a group. Two passes: rows are
    ranked within (group, hash bucket of ``spread_by``) and cut to ``k``,
    then the at most ``k * splits`` survivors of a group are ranked again.
    Every row of the true top ``k`` is in its bucket's top ``k``, so the
    result is exact, and no task sorts more than one bucket of a group.
    """
    bucket = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(splits))
    first = df.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy(group, "_b").orderBy(*order))
    ).where(F.col("_r") <= k).drop("_b", "_r")
    return first.withColumn(
        "rank", F.row_number().over(Window.partitionBy(group).orderBy(*order))
    ).where(F.col("rank") <= k)
