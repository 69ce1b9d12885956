"""From raw documents to packed training sequences.

Each stage takes a session, the documents that the stage before it kept, and the
folder of stored tables. All but the last return documents with the same columns:

1. ``quality_rules`` removes documents that fail a rule or come from a bad host.
2. ``line_dedup`` removes lines that recur across documents.
3. ``near_duplicates`` keeps one document of each group of near copies.
4. ``secret_scan`` replaces secrets in texts by marks.
5. ``packing`` tokenises the documents and packs them into sequences.

Null texts count as empty. Rows that share an id, or have none, are judged each by
itself; repeated rows are one document from the third stage on. Of near copies the
one with the smallest id stays. Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.llm import jobs, lines, packing, rules, secrets, simhash
from clickguard.llm.common import keep, read, stored, with_text


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, from hosts that mostly do."""
    return keep(docs, rules.judge(docs).where("kept AND NOT failed"), "text", "source")


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that recur across them."""
    kept = lines.drop_common_lines(docs)
    return with_text(kept, F.col("text")).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; one without an id if none has one."""
    found = stored(simhash.near_duplicates(docs), "near-duplicates")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_hash")).alias("first")
    kept = keep(docs, found.groupBy("root").agg(first).select("first.doc_id", "first.row_hash"), "text")
    # Only repeated rows share their id and text; only then do texts have to be compared.
    repeated = found.groupBy("doc_id", "row_hash").count().where("count > 1").head(1)
    return kept.dropDuplicates(["doc_id", "text"]) if repeated else kept


def secret_scan(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with marks in place of secrets."""
    return secrets.redact(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of each piece of each document in the packed sequences."""
    return jobs.piece_digests(packing.pack_documents(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("secret_scan", secret_scan),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, each one's result written and read again."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace("_", "-"))
    return docs
