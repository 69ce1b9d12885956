"""Quality rules with verdicts on whole hosts.

Each document gets counts of words, symbols, repeated lines and repeated
word windows, and fails or passes a few rules on them. Failures are summed by
host, each host's failure rate is shrunk towards the corpus by a beta prior
fitted to all hosts, and hosts whose shrunk rate is too high are rejected with
all their documents. Everything is a native expression or aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickguard.llm.common import BLANKS, let, stored

#: A document with fewer words fails.
MIN_WORDS = 50
#: A document with more than this share of its words in repeated windows fails.
MAX_REPEATED = 0.5
#: Symbols per word, and share of lines that repeat an earlier one.
MAX_SYMBOLS = 0.1
MAX_DUPLICATE_LINES = 0.5
#: Characters per word, on average.
WORD_CHARS = (2, 14)
#: A host is rejected above this shrunk failure rate.
MAX_HOST_RATE = 0.5

SYMBOLS = "[#*$%&|<>]"


def words(text: Column) -> Column:
    """The text's words: maximal runs without white space; none for null or blank text.

    Other white space becomes spaces first, because splitting at one plain
    character is several times faster than splitting at a pattern.
    """
    text = F.coalesce(text, F.lit(""))
    for blank in BLANKS[1:]:
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def repeated_words(words_: Column, window: int = 3) -> Column:
    """How many words lie in windows of ``window`` words found twice or more.

    Windows are compared by a 64-bit hash. Only texts with a repeated window
    pay for finding the positions: windows are sorted by hash, neighbours with
    equal hashes are repeats, and the words they cover are counted once.
    """
    def windows(hashes: Column) -> Column:
        joined = F.transform(hashes, lambda h, i: F.xxhash64(
            h, *(F.get(hashes, i + k) for k in range(1, window))))
        return F.slice(joined, 1, F.greatest(F.size(hashes) - (window - 1), F.lit(0)))

    def covered(keys: Column) -> Column:
        ordered = F.sort_array(F.transform(keys, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        at = let(ordered, lambda s: F.transform(
            F.filter(s, lambda e, k: (e["h"] == F.get(s, k + 1)["h"])
                     | (e["h"] == F.get(s, k - 1)["h"])),
            lambda e: e["i"]))
        return F.size(F.array_distinct(F.flatten(F.transform(
            at, lambda i: F.array(*(i + k for k in range(window)))))))

    found = let(F.transform(words_, lambda w: F.xxhash64(w)), windows)
    return let(found, lambda keys: F.when(
        F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0)).otherwise(covered(keys))
    ).cast("long")


def measures(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` with each document's counts.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` and ``n_dup_lines`` (lines with a word; those equal to an
    earlier one) and ``n_repeat_words``. Null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    parts = docs.select(*keep, text.alias("text"), words(text).alias("words"), lines.alias("lines"))
    return parts.select(
        *keep,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    )


def base_failed() -> Column:
    """Too short, or mostly repeated word windows."""
    return ((F.col("n_words") < MIN_WORDS)
            | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")))


def failed() -> Column:
    """Fails some rule: the base ones, symbols, repeated lines or odd word lengths."""
    mean = F.col("word_chars") / F.greatest("n_words", F.lit(1))
    return (base_failed()
            | (F.col("n_symbols") > MAX_SYMBOLS * F.col("n_words"))
            | (F.col("n_dup_lines") > MAX_DUPLICATE_LINES * F.col("n_lines"))
            | ~mean.between(*WORD_CHARS))


def host_rates(judged: DataFrame) -> DataFrame:
    """Per host: documents, failures and the failure rate shrunk by an empirical beta prior.

    The prior's mean is the corpus failure rate and its weight follows from how
    much hosts differ (method of moments over all hosts, weighted by their
    documents): alike hosts are pulled strongly to the mean, and a host with
    few documents more than one with many. ``judged`` has ``host`` and
    ``failed``; a null host is a host of its own.
    """
    hosts = judged.groupBy("host").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum(F.col("failed").cast("long")).alias("failures"))
    share = F.col("failures") / F.col("documents")
    sums = hosts.agg(
        F.sum("documents").alias("n"), F.sum("failures").alias("f"),
        F.sum(share * F.col("failures")).alias("squares"), F.count(F.lit(1)).alias("hosts"),
    ).first()
    n, failures = sums["n"] or 0, sums["f"] or 0
    mean = failures / n if n else 0.0
    spread = max((sums["squares"] or 0.0) / n - mean * mean, 0.0) if n else 0.0
    # Part of the spread is chance: mean (1 - mean) per document, one share for each host.
    spread -= mean * (1 - mean) * sums["hosts"] / n if n else 0.0
    weight = min(max(mean * (1 - mean) / spread - 1, 1.0), 1e6) if spread > 0 else 1e6
    return hosts.withColumn("rate", (F.col("failures") + mean * weight) / (F.col("documents") + weight))


def judge(docs: DataFrame, host: str = "source") -> DataFrame:
    """A verdict on each document: its measures, ``base_failed``, ``failed``, ``host_rate`` and ``kept``.

    A document is kept if it passes the base rules and its host's shrunk failure
    rate is at most ``MAX_HOST_RATE``. The other rules only count towards that rate;
    ``failed`` says whether the document itself fails any. The measures are computed
    once and stored without the texts; ``row_hash``, of the text and the host, tells
    rows with the same id apart. An empty table gives an empty result.
    """
    own = docs.select("doc_id", "text", F.col(host).alias("host"), F.xxhash64("text", host).alias("row_hash"))
    counts = stored(measures(own, "doc_id", "host", "row_hash"), "quality-measures")
    judged = counts.select("*", base_failed().alias("base_failed"), failed().alias("failed"))
    rates = host_rates(judged).select(F.col("host").alias("rated"), F.col("rate").alias("host_rate"))
    # A null-safe join reshuffles both sides, so that a host with a large share
    # of all documents can be split at run time.
    joined = judged.join(rates, F.col("host").eqNullSafe(F.col("rated")), "left")
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "failed", "host_rate", "row_hash",
        (~F.col("base_failed") & (F.col("host_rate") <= MAX_HOST_RATE)).alias("kept"))
