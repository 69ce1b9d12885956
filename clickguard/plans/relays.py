"""Jobs over the events that edge relays hand over, late, repeatedly and out of order.

A relay sends an event again until it is acknowledged, so deliveries share a
``seq``. One job keeps an hourly table right while deliveries keep coming; the
others judge addresses by their first minute of traffic and by the content that
they share with known bots.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickguard.config import DEFAULTS, run_folder
from clickguard.operators.events import keep_detector_types
from clickguard.plans import classifier
from clickguard.sources import store
from clickguard.sources.tables import relay_events, relay_labels

# ------------------------------------------------------------ hourly table

#: Sequence numbers in one folder of the numbers seen so far.
SEQ_SPAN = 1_000_000
HOURLY = ("category_id BIGINT, clicks BIGINT, views BIGINT, addresses BIGINT, last_fetch BIGINT, "
          "hour BIGINT")


def hourly_traffic_table(spark: SparkSession, data_dir: str, root: str | None = None,
                         fetches_per_step: int = 24) -> DataFrame:
    """Clicks, views and addresses per hour and category, kept under ``root`` as fetches come in.

    Takes up after the last finished fetch and works through the new ones in
    order, ``fetches_per_step`` at a time; the table does not depend on that number.
    """
    root = (root or run_folder(spark, "hourly-traffic")).rstrip("/")
    deliveries = relay_events(spark, data_dir)
    done = store.read_current(spark, f"{root}/progress", "fetch_id BIGINT").agg(F.max("fetch_id")).first()[0]
    new = deliveries if done is None else deliveries.where(F.col("fetch_id") > done)
    fetches = sorted(r[0] for r in new.select("fetch_id").distinct().collect() if r[0] is not None)
    progress = store.Writer(f"{root}/progress")
    for at in range(0, len(fetches), fetches_per_step):
        first, last = fetches[at], fetches[min(at + fetches_per_step, len(fetches)) - 1]
        take_in(deliveries.where(F.col("fetch_id").between(first, last)), root, first)
        progress.replace(spark.createDataFrame([(last,)], "fetch_id BIGINT"))
    return _stored(spark, f"{root}/hours", HOURLY).select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"),
        "category_id", "clicks", "views", "addresses", "last_fetch")


def take_in(deliveries: DataFrame, root: str, first_fetch: int) -> None:
    """Correct the table under ``root`` by the deliveries of some fetches, from ``first_fetch`` on.

    Only an event's first delivery counts. Numbers seen so far are stored by
    range, and only the ranges of these deliveries are read. New events are stored
    by hour, and only their hours are counted again. Output is stored by fetch, so
    work repeated after a failure replaces itself.
    """
    spark = deliveries.sparkSession
    order = F.struct("fetch_id", "timestamp")
    firsts = deliveries.groupBy("seq").agg(F.min_by(F.struct(*deliveries.columns), order).alias("e")).select(
        "e.*", F.expr(f"seq div {SEQ_SPAN}").alias("span"))
    firsts = store.step(firsts, "first-deliveries")
    spans = [r[0] for r in firsts.select("span").distinct().collect()]
    seen = _stored(spark, f"{root}/seen", "seq BIGINT, span BIGINT, fetch_id BIGINT").where(
        F.col("span").isin(spans) & (F.col("fetch_id") < first_fetch)).select("seq")
    fresh = store.step(firsts.join(seen, "seq", "left_anti"), "new-events")
    _put(fresh.select("seq", "span", "fetch_id"), f"{root}/seen", "span", "fetch_id")
    events = fresh.where(F.col("event").isin(*DEFAULTS.event_types)).select(
        "category_id", "ip", "event",
        # Hours since the epoch: names of folders then do not depend on the session's time zone.
        F.floor(F.unix_seconds("timestamp") / 3600).alias("hour"), "fetch_id")
    _put(events, f"{root}/events", "hour", "fetch_id")

    hours = [r[0] for r in events.select("hour").distinct().collect()]
    last_fetch = deliveries.agg(F.max("fetch_id")).first()[0]
    touched = _stored(spark, f"{root}/events", (
        "category_id BIGINT, ip STRING, event STRING, hour BIGINT, fetch_id BIGINT")).where(
        F.col("hour").isin(hours) & (F.col("fetch_id") <= last_fetch))
    # By address first, so that a busy category is counted by many tasks.
    by_ip = touched.groupBy("hour", "category_id", "ip").agg(
        F.count_if(F.col("event") == "click").alias("clicks"), F.count_if(F.col("event") == "view").alias("views"),
        F.max("fetch_id").alias("last_fetch"))
    table = by_ip.groupBy("hour", "category_id").agg(
        F.sum("clicks").alias("clicks"), F.sum("views").alias("views"), F.count("ip").alias("addresses"),
        F.max("last_fetch").alias("last_fetch"))
    _put(table, f"{root}/hours", "hour")


def _put(df: DataFrame, path: str, *by: str) -> None:
    """Write ``df`` partitioned ``by`` columns, replacing only the partitions it has rows for."""
    df.repartition(*by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A partitioned table, empty before its first write."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    exists = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)
    return spark.read.schema(schema).parquet(path) if exists else spark.createDataFrame([], schema)


# ------------------------------------------------------------ judging addresses


def unique_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and views with an address, each as first sent."""
    deliveries = relay_events(spark, data_dir)
    columns = ["ip", "category_id", "event", "unix_time", "timestamp"]
    firsts = deliveries.groupBy("seq").agg(F.min_by(F.struct(*columns), "timestamp").alias("e"))
    return keep_detector_types(firsts.select("seq", "e.*"))


EARLY_FEATURES = ("events", "click_share", "categories", "seconds", "mean_step", "step_spread", "even_share")


def early_features(events: DataFrame) -> DataFrame:
    """How each address behaves in the 60 s from its first event: pace, regularity, clicks and categories."""
    starts = events.groupBy("ip").agg(F.min("timestamp").alias("start"), F.max("ip").alias("of")).select("of", "start")
    us = F.unix_micros("timestamp")
    early = events.join(starts, (F.col("ip") == F.col("of")) & (us < F.unix_micros("start") + 60_000_000))
    order = Window.partitionBy("ip").orderBy("timestamp", "seq")
    steps = early.withColumn("step", (us - F.lag(us).over(order)) / 1e6)
    return steps.groupBy("ip").agg(
        F.count(F.lit(1)).alias("early_events"),
        F.count(F.lit(1)).cast("double").alias("events"),
        F.avg((F.col("event") == "click").cast("double")).alias("click_share"),
        F.count_distinct(F.struct("category_id")).cast("double").alias("categories"),
        ((F.max(us) - F.min(us)) / 1e6).alias("seconds"),
        F.coalesce(F.avg("step"), F.lit(60.0)).alias("mean_step"),
        F.coalesce(F.stddev_pop("step"), F.lit(60.0)).alias("step_spread"),
        F.coalesce(F.avg((F.col("unix_time") % 2 == 0).cast("double")), F.lit(0.5)).alias("even_share"))


def early_bot_warning(spark: SparkSession, data_dir: str, model_path: str | None = None,
                      report: dict | None = None) -> DataFrame:
    """Bot scores from each address's first minute of traffic, before any rule's limit can be reached.

    The model is saved to ``model_path``, by default a new folder under the
    checkpoint folder. Precision and recall on addresses held out of training are
    logged, and put into ``report`` when a dict is passed.
    """
    features = store.step(early_features(unique_events(spark, data_dir)), "early-features")
    verdicts = relay_labels(spark, data_dir).where("ip IS NOT NULL AND is_bot IS NOT NULL").groupBy("ip").agg(
        F.max("is_bot").alias("is_bot"))
    model = classifier.train(features, verdicts, columns=EARLY_FEATURES)
    model.write().overwrite().save(model_path or run_folder(spark, "early-bot-model"))
    scores = classifier.score(model, features)
    found = classifier.evaluate(scores, verdicts)
    logging.getLogger(__name__).info(
        "held-out addresses: precision %s, recall %s", found.precision, found.recall)
    if report is not None:
        report.update(vars(found), precision=found.precision, recall=found.recall)
    return scores.join(features.select("ip", "early_events"), "ip").select(
        "ip", "early_events", "bot_score", "is_bot")


#: The chance that the walker jumps back to a known bot, and rounds of refinement.
RESTART = 0.15
ROUNDS = 20


def suspicion_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely each address's visits tie it to known bots, 1 being what its traffic alone explains."""
    events = unique_events(spark, data_dir).where("category_id IS NOT NULL")
    visits = store.step(events.groupBy("ip", "category_id").agg(F.count(F.lit(1)).alias("n")), "visits")
    labels = relay_labels(spark, data_dir).where("ip IS NOT NULL").groupBy("ip").agg(F.max("is_bot").alias("is_bot"))
    ips = store.step(visits.groupBy("ip").agg(F.sum("n").alias("events")).join(labels, "ip", "left"), "addresses")
    return suspicion(visits, ips)


def suspicion(visits: DataFrame, ips: DataFrame) -> DataFrame:
    """``ip, events, is_bot, suspicion`` by a random walk with restarts at known bots.

    ``visits`` has the events ``n`` of each ``ip`` and ``category_id``. A node's
    share of the walker's time, per event, is the average over its events of the
    other ends' values, less the restarts, which seeds get back. Chebyshev
    iteration on these averages leaves a third of the error in each round, so a
    fixed number of rounds suffices for any input.
    """
    totals = ips.agg(F.sum("events"), F.count_if("is_bot")).first()
    if not totals[1]:
        return ips.select("ip", "events", "is_bot", F.lit(None).cast("double").alias("suspicion"))
    follow = 1 - RESTART
    jump = F.when(F.col("is_bot"), RESTART * 2 * totals[0] / totals[1] / F.col("events")).otherwise(0.0)
    state = ips.select("ip", jump.alias("jump"), jump.alias("now"), F.lit(0.0).alias("before"))
    # The averages over two steps have eigenvalues from 0 to follow ** 2.
    scale = 2 / (2 - follow ** 2)
    spread = follow ** 2 / (2 - follow ** 2)
    weight = 1.0
    for _ in range(ROUNDS):
        categories = visits.join(state.select("ip", "now"), "ip").groupBy("category_id").agg(
            (follow * F.sum(F.col("n") * F.col("now")) / F.sum("n")).alias("value"))
        reached = visits.join(categories, "category_id").groupBy("ip").agg(
            (follow * F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("value"))
        step = scale * (F.col("jump") + F.col("value") - F.col("now"))
        following = F.col("before") + weight * (step + F.col("now") - F.col("before"))
        state = store.step(state.join(reached, "ip").select(
            "ip", "jump", following.alias("next"), F.col("now").alias("before")
        ).withColumnRenamed("next", "now"), "suspicion")
        weight = 1 / (1 - spread ** 2 / 2) if weight == 1.0 else 1 / (1 - spread ** 2 * weight / 4)
    return ips.join(state.select("ip", F.col("now").alias("suspicion")), "ip").select(
        "ip", "events", "is_bot", "suspicion")
