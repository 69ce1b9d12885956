"""Removal of lines that recur across documents.

Lines are normalised and hashed, the documents that hold each hash are
counted, and lines over the limit go everywhere but in one document, which
keeps its copy. Texts are put together again from the lines that stay, in
their order. Only hashes and positions are shuffled until then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickguard.llm.common import BLANKS, let

#: Shorter lines are never dropped.
MIN_CHARS = 20
#: A line found in this many documents is dropped.
MIN_DOCUMENTS = 3

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z in lower case (other letters as they are)."""
    def lowered(key: Column) -> Column:
        # lower() equals the replacement of A-Z on ASCII text, and is much faster.
        return F.when(F.octet_length(key) == F.length(key), F.lower(key)).otherwise(
            F.translate(key, _UPPER, _UPPER.lower()))

    return let(F.btrim(line, F.lit(BLANKS)), lowered)


def line_hashes(text: Column, min_chars: int = MIN_CHARS) -> Column:
    """A 64-bit hash for each line of the text, null where the line is too short."""
    return F.transform(F.split(text, "\n"), lambda line: let(line_key(line), lambda key: F.when(
        F.length(key) >= min_chars, F.xxhash64(key))))


def drop_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS,
                      min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with recurring lines removed from ``text``, and ``n_lines`` and ``n_dropped``.

    A line of at least ``min_chars`` characters found in ``min_documents``
    documents goes from all but the one with the largest ``doc_id``. A null
    text counts as one empty line and comes back empty. Rows that share an id
    count as one document, and so do rows without an id that have the same text.
    Rows that share the largest id all keep the line, and rows without an id
    keep theirs. Other columns pass unchanged
    (``n_lines`` and ``n_dropped`` replace columns of these names).
    """
    own = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    docs = docs.select(*own).withColumn("text", F.coalesce("text", F.lit("")))
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                         line_hashes(F.col("text"), min_chars).alias("hashes"))

    document = F.coalesce("doc_id", "text_hash").alias("document")
    once = hashed.select("doc_id", document, F.explode(F.array_distinct("hashes")).alias("hash"))
    # ``line`` repeats the grouping key. The join on it shuffles this side anew,
    # and only then can Spark split the partition of a very common line.
    common = (once.where("hash IS NOT NULL").groupBy("hash")
              .agg(F.count_distinct("document").alias("n"), F.max("doc_id").alias("last_id"),
                   F.max("hash").alias("line"))
              .where(F.col("n") >= min_documents).select("line", "last_id"))
    cuts = (hashed.select("doc_id", "text_hash", F.posexplode("hashes").alias("position", "hash"))
            .where("hash IS NOT NULL")
            .join(common, (F.col("hash") == F.col("line")) & (F.col("doc_id") < F.col("last_id")))
            .groupBy("doc_id", "text_hash")
            # Repeated rows find the same positions.
            .agg(F.sort_array(F.collect_set("position")).alias("cuts"))
            .select(F.col("doc_id").alias("cut_id"), F.col("text_hash").alias("cut_hash"), "cuts"))

    # Columns are named by their table, as others of ``docs`` may have the same names.
    joined = docs.join(cuts, (docs["doc_id"] == cuts["cut_id"])
                       & (F.xxhash64(docs["text"]) == cuts["cut_hash"]), "left")
    lines, cut = F.split(docs["text"], "\n"), cuts["cuts"]
    return joined.select(
        *(F.when(cut.isNull(), docs["text"]).otherwise(
            without(lines, cut)).alias("text") if c == "text" else docs[c] for c in own),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size(cut), F.lit(0)).cast("long").alias("n_dropped"))


def without(lines: Column, cuts: Column) -> Column:
    """The lines joined again without those at the ascending positions ``cuts``."""
    def runs(lines_: Column) -> Column:
        def run(k: Column) -> Column:
            start = F.coalesce(F.get(cuts, k - 1) + 1, F.lit(0))
            end = F.coalesce(F.get(cuts, k), F.size(lines_))
            return F.slice(lines_, start + 1, end - start)

        return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(cuts)), run)), "\n")

    return let(lines, runs)
