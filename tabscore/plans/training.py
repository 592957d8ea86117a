"""Retraining and evaluating the churn model on observed outcomes.

Training pairs are feature rows (one per customer) joined with each customer's
latest outcome; rows with a missing feature are dropped. The model is MLlib's
distributed logistic regression: the stated objective

    mean log-loss + 0.005 * sum(w^2)   (intercept not penalised)

is MLlib's ``regParam * 0.5 * ||w||^2`` with regParam 0.01, elastic net 0 and
``standardization=False`` (the penalty then applies to the weights as stated).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.errors import AnalysisException
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.operators.metrics import auc_by_group
from tabscore.operators.model import (
    INTERCEPT,
    LinearModel,
    linear_score,
    load_linear_model,
    threshold_label,
)
from tabscore.plans.churn import KEY, featurize
from tabscore.plans.outcome_reports import latest_outcomes
from tabscore.plans.scoring import PRODUCTION_MODEL
from tabscore.session import read_table, shared_dir, stored

log = logging.getLogger(__name__)

L2_WEIGHT = 0.005
RETRAINED_VERSION = "retrained"
# Customers whose key ends in A to F are held out from training.
HOLDOUT_PATTERN = r"[A-F]\z"


def training_pairs(spark: SparkSession, data_dir: str, feats: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """Feature rows of keyed customers with their latest outcome as ``label``; rows
    with any NULL feature dropped. Returns the frame and the feature names. ``feats`` is
    the feature table of the raw batch where the caller has it already."""
    if feats is None:
        feats = featurize(read_table(spark, data_dir, "churn_raw"), materialize=True)
    names = [c for c in feats.columns if c != KEY]
    outs = latest_outcomes(read_table(spark, data_dir, "churn_outcomes")).select(KEY, "churned")
    # One predicate for "no feature is NULL": per-column isNotNull filters would be
    # propagated through the whole featurize projection by the optimizer.
    complete = F.size(F.array_compact(F.array(*[F.col(f"`{c}`").cast("double") for c in names])))
    pairs = feats.filter(F.col(KEY).isNotNull()).join(outs, KEY).filter(complete == len(names))
    # Training passes over the pairs many times: store them once in the shared folder, so
    # that features and outcomes meet in one shuffle.
    return stored(pairs.withColumn("label", F.col("churned").cast("double")), "training-pairs"), names


def fit_logistic(pairs: DataFrame, names: list[str], l2: float = L2_WEIGHT):
    """Fit the penalised logistic regression to convergence; returns (intercept,
    weights in ``names`` order)."""
    assembled = VectorAssembler(inputCols=names, outputCol="features").transform(
        pairs.select(*[F.col(f"`{c}`").cast("double").alias(c) for c in names], "label"))
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", regParam=2 * l2, elasticNetParam=0.0,
        standardization=False, fitIntercept=True, maxIter=1000, tol=1e-12,
    )
    model = lr.fit(assembled)
    return float(model.intercept), [float(w) for w in model.coefficients.toArray()], model


def model_rows(spark: SparkSession, intercept: float, weights: list[float], names: list[str],
               version: str = RETRAINED_VERSION) -> DataFrame:
    """Weights in the stored model layout (model_version, output_kind,
    label_threshold, feature, weight)."""
    rows = [(version, "probability", 0.5, INTERCEPT, intercept)] + [
        (version, "probability", 0.5, n, w) for n, w in zip(names, weights)
    ]
    schema = "model_version string, output_kind string, label_threshold double, feature string, weight double"
    return spark.createDataFrame(rows, schema)


def train_churn_logistic(spark: SparkSession, data_dir: str, feats: DataFrame | None = None) -> DataFrame:
    """Retrain the churn model on features and latest outcomes and save its weights
    as model version 'retrained' where scoring jobs read model coefficients. ``feats`` as
    in :func:`training_pairs`."""
    pairs, names = training_pairs(spark, data_dir, feats)
    intercept, weights, _ = fit_logistic(pairs, names)
    rows = model_rows(spark, intercept, weights, names)
    path = model_store(spark)
    trained_at = dt.datetime.now(dt.timezone.utc)
    rows.withColumn("trained_at", F.lit(trained_at)).write.mode("append").parquet(path)
    log.info("retrained model saved to %s", path)
    return spark.read.parquet(path).where(F.col("trained_at") == F.lit(trained_at)).drop("trained_at")


def model_store(spark: SparkSession) -> str:
    """Where retrained weights are kept, each training beside the earlier ones."""
    return f"{shared_dir(spark).rstrip('/')}/retrained_models"


def saved_model(spark: SparkSession, version: str = RETRAINED_VERSION) -> LinearModel:
    """The latest saved training of a model version; fails when there is none."""
    try:
        rows = spark.read.parquet(model_store(spark))
    except AnalysisException as err:
        raise ValueError("no retrained model is saved") from err
    latest = rows.where(F.col("model_version") == version).agg(F.max("trained_at")).first()[0]
    return load_linear_model(rows.where(F.col("trained_at") == F.lit(latest)), version)


def score_with_retrained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on all observed outcomes, then score the raw batch with the saved weights
    next to the production model, to compare both before switching."""
    feats = featurize(read_table(spark, data_dir, "churn_raw"), materialize=True)
    train_churn_logistic(spark, data_dir, feats)
    production = load_linear_model(read_table(spark, data_dir, "model_coefficients"), PRODUCTION_MODEL)
    scores = {"": saved_model(spark), "production_": production}
    sides = feats.select(KEY, *[
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-linear_score(m)))).alias(f"{name}probability") for name, m in scores.items()])
    return sides.select(
        KEY, threshold_label("probability").alias("prediction"), F.col("probability").alias("churn_probability"),
        threshold_label("production_probability").alias("production_prediction"), "production_probability")


def holdout_churn_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on customers whose key does not end in A-F, score the held-out ones and
    report the exact ROC AUC of their scores."""
    pairs, names = training_pairs(spark, data_dir)
    holdout = F.col(KEY).rlike(HOLDOUT_PATTERN)
    train, test = pairs.filter(~holdout), pairs.filter(holdout)
    _, _, model = fit_logistic(train, names)
    assembled = VectorAssembler(inputCols=names, outputCol="features").transform(
        test.select(KEY, *[F.col(f"`{c}`").cast("double").alias(c) for c in names], "label"))
    scored = model.transform(assembled).select(
        F.lit(1).alias("g"), vector_to_array("probability")[1].alias("p"),
        F.col("label").cast("int").alias("y"))
    auc = auc_by_group(scored, ["g"], "p", "y").first()
    counts = pairs.agg(F.count_if(~holdout).alias("n_train"), F.count_if(holdout).alias("n_holdout"))
    value = None if auc is None else float(auc["auc"])
    return counts.select("n_train", "n_holdout", F.lit(value).cast("double").alias("holdout_auc"))
