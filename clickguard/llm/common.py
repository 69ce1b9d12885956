"""Helpers shared by the corpus operators: table access, stored steps, Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.config import run_folder, table_path

#: White space between words: space, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\f\r"
#: A pattern for a run of that white space.
BLANK_RUN = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    This computes a step once, cuts its lineage and survives the loss of any
    executor. The folder belongs to the run; it goes when the checkpoint
    folder is cleared.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it.

    An expression that a lambda refers to would otherwise be computed again
    for each element the lambda sees.
    """
    return F.transform(F.array(value), body)[0]


def map_rows(df: DataFrame, columns: list[str], schema: str,
             rows: Callable[[Iterator[tuple]], Iterator[tuple]], batch_rows: int = 256) -> DataFrame:
    """Apply ``rows`` to the tuples of ``columns`` of each partition, streamed in Arrow batches.

    ``rows`` takes and returns an iterator, so a task holds one input batch
    and at most ``batch_rows`` results at a time.
    """
    def tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
        step = max(batch_rows, 64)
        for at in range(0, batch.num_rows, step):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, step).columns))

    return _mapped(df, columns, schema, rows, batch_rows, tuples)


def map_blocks(df: DataFrame, columns: list[str], schema: str,
               rows: Callable[[Iterator[tuple]], Iterator[tuple]], batch_rows: int = 256) -> DataFrame:
    """As :func:`map_rows`, for few large rows: one is taken at a time, its arrays of numbers by numpy."""
    def value(found: pa.Scalar):
        items = getattr(found, "values", None)
        if items is None or items.null_count or not pa.types.is_primitive(items.type):
            return found.as_py()
        return items.to_numpy(zero_copy_only=False)

    def tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
        for at in range(batch.num_rows):
            yield tuple(value(column[at]) for column in batch.columns)

    return _mapped(df, columns, schema, rows, batch_rows, tuples)


def _mapped(df: DataFrame, columns: list[str], schema: str, rows: Callable[[Iterator[tuple]], Iterator[tuple]],
            batch_rows: int, tuples: Callable[[pa.RecordBatch], Iterator[tuple]]) -> DataFrame:
    spark = df.sparkSession
    out_type = pa.schema([(f.name, _ARROW[f.dataType.simpleString()])
                          for f in spark.createDataFrame([], schema).schema.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for row in rows(row for batch in batches for row in tuples(batch)):
            held.append(row)
            if len(held) == batch_rows:
                yield _batch(held, out_type)
                held = []
        if held:
            yield _batch(held, out_type)

    return df.select(*columns).mapInArrow(run, schema)


_ARROW = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
    "boolean": pa.bool_(), "binary": pa.binary(), "array<double>": pa.list_(pa.float64()),
    "array<bigint>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()), "array<boolean>": pa.list_(pa.bool_()),
}


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


class Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


def fold(doc_id: Column) -> Column:
    """A document's fold, 0 to 4, by a fixed hash of its id; fold 0 is held out."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5


def keep(docs: DataFrame, found: DataFrame, *columns: str) -> DataFrame:
    """The rows of ``docs`` named in ``found`` by ``doc_id`` and by ``row_hash``, a hash of ``columns``.

    A null id matches a null one. The hash tells rows that share an id apart.
    """
    kept = found.select(F.col("doc_id").alias("kept_id"), F.col("row_hash").alias("kept_hash"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"])
                     & (F.xxhash64(*(docs[c] for c in columns)) == kept["kept_hash"]), "left_semi")


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with a new ``text``, and ``n_chars`` brought up to date where there is one."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed
