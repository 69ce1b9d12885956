"""A stored table with one row per key, changed bucket by bucket.

Rows lie in buckets by a hash of their key. A write puts new files for the buckets
that it changes into a folder of its own; a small list of which write each bucket's
current rows are from then replaces the one before. Readers take the newest list,
so they see all of a write or nothing of it, and a write that fails leaves the
table as it was.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.config import new_name
from clickguard.sources import store

_CURRENT = "bucket INT, write STRING"


class KeyedTable:
    """The table under ``root``, with columns ``schema``. Only one writer may change it at a time.

    Files that this object wrote are removed when neither the current nor the
    previous list names them, so that a reader of the previous one can finish.
    """

    def __init__(self, root: str, schema: str, key: str = "ip", buckets: int = 32):
        self.root, self.schema, self.key, self.buckets = root.rstrip("/"), schema, key, buckets
        self.own: set[tuple[int, str]] = set()
        self.lists = store.Writer(f"{self.root}/current")

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _current(self, spark: SparkSession) -> dict[int, str]:
        # At most one row for each bucket.
        return {r["bucket"]: r["write"] for r in store.read_current(spark, self.lists.root, _CURRENT).collect()}

    def _rows(self, spark: SparkSession, places: dict[int, str]) -> DataFrame:
        if not places:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(
            *(f"{self.root}/rows/{write}/bucket={bucket}" for bucket, write in places.items()))

    def exists(self, spark: SparkSession) -> bool:
        """Whether anything was written yet, be it no rows."""
        return store.current_path(spark, self.lists.root) is not None

    def read(self, spark: SparkSession) -> DataFrame:
        """All current rows; none before the first write."""
        return self._rows(spark, self._current(spark))

    def replace(self, rows: DataFrame) -> None:
        """Put ``rows`` in place of all current ones."""
        self._write(rows, {}, self._current(rows.sparkSession))

    def change(self, keys: DataFrame, new_rows: Callable[[DataFrame], DataFrame]) -> int:
        """Rewrite the buckets that hold any of ``keys``, and no others.

        ``new_rows`` makes their rows from the current ones. Returns the number of
        buckets rewritten.
        """
        spark = keys.sparkSession
        touched = {r[0] for r in keys.select(self._bucket().alias("bucket")).distinct().collect()}
        before = self._current(spark)
        if touched:
            rows = new_rows(self._rows(spark, {b: w for b, w in before.items() if b in touched}))
            self._write(rows, {b: w for b, w in before.items() if b not in touched}, before)
        return len(touched)

    def _write(self, rows: DataFrame, kept: dict[int, str], before: dict[int, str]) -> None:
        spark, write = rows.sparkSession, new_name("write")
        folder = f"{self.root}/rows/{write}"
        rows.withColumn("bucket", self._bucket()).repartition("bucket").write.partitionBy("bucket").parquet(folder)
        written = {int(name.removeprefix("bucket=")) for name in store.names(spark, folder) if name.startswith("bucket=")}
        current = kept | dict.fromkeys(written, write)
        self.lists.replace(spark.createDataFrame(list(current.items()), _CURRENT).coalesce(1))
        self.own |= {(bucket, write) for bucket in written}
        for bucket, old in self.own - current.items() - before.items():
            store.remove(spark, f"{self.root}/rows/{old}/bucket={bucket}")
            self.own.discard((bucket, old))
