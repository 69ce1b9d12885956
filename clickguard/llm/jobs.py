"""The corpus operators applied to stored tables, with compact results.

Each job takes a session and a folder of tables, runs one operator over a whole
table with its production parameters, and returns counts and digests in place of
texts and token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.llm import (
    alignment,
    bpe,
    extraction,
    lines,
    packing,
    phrases,
    quality,
    rules,
    scoring,
    secrets,
    simhash,
    toxicity,
)
from clickguard.llm.common import read

#: From this probability on a document counts as good.
GOOD = 0.3


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id``, ``held_out``, ``score`` and ``predicted``."""
    return toxicity.score_documents(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id``, ``held_out``, ``score`` and ``predicted``."""
    scored = quality.score_documents(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``."""
    return extraction.extract(read(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, and all spans as text and digest."""
    found = secrets.scan(read(spark, data_dir, "documents"))
    spans = F.arrays_zip("kinds", "starts", "ends")

    def listed(items: Column) -> Column:
        return F.array_join(F.transform(items, lambda s: F.concat_ws(
            ":", s["kinds"], s["starts"], s["ends"])), ",")

    base = F.filter(spans, lambda s: s["kinds"].isin(*secrets.PATTERNS))
    return found.select(
        "doc_id", *(_count(kind).alias(f"n_{kind}") for kind in secrets.PATTERNS),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(spans).alias("spans"))


def _count(kind: str) -> Column:
    return F.size(F.filter("kinds", lambda k: k == kind)).cast("long")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash ``fingerprint`` and the smallest ``doc_id`` of its component."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, those dropped as common, and a digest of the text that stays."""
    kept = lines.drop_common_lines(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the bytes they decode to."""
    decoded = bpe.decode(bpe.encode(read(spark, data_dir, "documents")))
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    return piece_digests(packing.pack_documents(read(spark, data_dir, "documents")))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Packed pieces with length and checksum in place of their ids."""
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "sequence_tokens", "step_group")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures and the verdict on every document."""
    return rules.judge(read(spark, data_dir, "documents")).drop("row_hash")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens, groups and links of two tokenizers in every document, with a digest of the groups."""
    found = alignment.align(read(spark, data_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256")


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every document by a model of six sevenths of the documents."""
    docs = read(spark, data_dir, "documents")
    own = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    return scoring.score(docs.withColumn("held_out", own), "held_out")


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words most belong together."""
    return phrases.first_of_each_language(phrases.mine(read(spark, data_dir, "documents")), 2000)
