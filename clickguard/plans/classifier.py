"""A learned bot score from behaviour, trained on analysts' verdicts.

Features come from the events only (:func:`clickguard.plans.reports.ip_features`),
log-scaled. About a fifth of the labelled addresses are held out by a fixed
hash of the address, which ignores verdicts and behaviour; the model (Spark
ML gradient-boosted trees with a fixed seed, so the same input gives the
same scores) is trained on the rest and scored on the held-out addresses.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.config import checkpoint_root, run_folder
from clickguard.operators.blocklist import latest_verdicts
from clickguard.operators.events import detector_events
from clickguard.plans.reports import ip_features
from clickguard.sources.tables import click_events, ip_labels

FEATURES = (
    "log_events", "log_clicks", "log_views", "log_categories", "log_windows",
    "log_max_window_events", "log_max_window_categories", "events_per_window",
    "categories_per_event", "click_share", "has_gap", "log_max_gap",
)
HOLDOUT_BUCKETS = 5


def holdout(ip: F.Column) -> F.Column:
    """True for about one address in five, by a fixed hash of the address text."""
    return F.pmod(F.xxhash64(ip), F.lit(HOLDOUT_BUCKETS)) == 0


def feature_frame(events: DataFrame) -> DataFrame:
    """``ip`` plus the model's numeric features."""
    f = ip_features(events)

    def lg(c: str) -> F.Column:
        return F.log1p(F.col(c).cast("double"))

    return f.select(
        "ip",
        lg("events").alias("log_events"),
        lg("clicks").alias("log_clicks"),
        lg("views").alias("log_views"),
        lg("categories").alias("log_categories"),
        lg("windows").alias("log_windows"),
        lg("max_window_events").alias("log_max_window_events"),
        lg("max_window_categories").alias("log_max_window_categories"),
        (F.col("events") / F.col("windows")).alias("events_per_window"),
        (F.col("categories") / F.col("events")).alias("categories_per_event"),
        F.col("click_share").cast("double").alias("click_share"),
        F.col("max_gap").isNotNull().cast("double").alias("has_gap"),
        F.log1p(F.greatest(F.coalesce(F.col("max_gap"), F.lit(0)), F.lit(0)).cast("double"))
        .alias("log_max_gap"),
    )


@dataclass
class Evaluation:
    """Held-out quality of a trained model."""

    tp: int
    fp: int
    fn: int
    tn: int

    @property
    def precision(self) -> float | None:
        return self.tp / (self.tp + self.fp) if self.tp + self.fp else None

    @property
    def recall(self) -> float | None:
        return self.tp / (self.tp + self.fn) if self.tp + self.fn else None


def train(features: DataFrame, verdicts: DataFrame, seed: int = 7,
          columns: Sequence[str] = FEATURES) -> PipelineModel:
    """Fit the model on labelled addresses outside the hold-out."""
    labelled = features.join(verdicts, "ip").where(~holdout(F.col("ip")))
    train_rows = labelled.select("*", F.col("is_bot").cast("double").alias("label"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(columns), outputCol="features"),
            GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4,
                          seed=seed),
        ]
    )
    return pipeline.fit(train_rows)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``ip, bot_score, is_bot`` for every address of ``features``."""
    scored = model.transform(features)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select("ip", p.alias("bot_score"), (p >= 0.5).alias("is_bot"))


def evaluate(scores: DataFrame, verdicts: DataFrame) -> Evaluation:
    """Confusion counts on the held-out labelled addresses."""
    rows = scores.join(verdicts.withColumnRenamed("is_bot", "truth"), "ip").where(
        holdout(F.col("ip"))
    )
    c = rows.agg(
        F.count(F.when(F.col("is_bot") & F.col("truth"), 1)).alias("tp"),
        F.count(F.when(F.col("is_bot") & ~F.col("truth"), 1)).alias("fp"),
        F.count(F.when(~F.col("is_bot") & F.col("truth"), 1)).alias("fn"),
        F.count(F.when(~F.col("is_bot") & ~F.col("truth"), 1)).alias("tn"),
    ).first()
    return Evaluation(c["tp"], c["fp"], c["fn"], c["tn"])


def bot_classifier(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    report: dict | None = None,
) -> DataFrame:
    """Scores for every address with events; the model is saved to ``model_path``.

    Without a path the model goes to a new folder under the checkpoint folder.
    Held-out precision and recall are logged, and put into ``report`` when a
    dict is passed.
    The features are checkpointed once, as training, scoring and evaluation
    all read them.
    """
    events = detector_events(
        click_events(spark, data_dir), ["ip", "unix_time", "category_id", "event", "timestamp"]
    )
    checkpoint_root(spark)
    features = feature_frame(events).checkpoint()
    verdicts = latest_verdicts(ip_labels(spark, data_dir))
    model = train(features, verdicts)
    model.write().overwrite().save(model_path or run_folder(spark, "bot-model"))
    scores = score(model, features)
    ev = evaluate(scores, verdicts)
    logging.getLogger(__name__).info(
        "held-out addresses: precision %s, recall %s", ev.precision, ev.recall)
    if report is not None:
        report.update(tp=ev.tp, fp=ev.fp, fn=ev.fn, tn=ev.tn,
                      precision=ev.precision, recall=ev.recall)
    return scores
