"""Scoring with stored artefacts: Python model objects, and an exported feature table."""

from __future__ import annotations

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscore.operators.model import LinearModel, load_linear_model, predict_batch, score_linear
from tabscore.operators.vector import split_features
from tabscore.plans.churn import KEY, feature_columns, featurize
from tabscore.plans.scoring import PRODUCTION_MODEL, model
from tabscore.session import new_run_dir, read_table
from tabscore.sinks.files import write_csv
from tabscore.sources.stage import read_stage


class ProbabilityObject:
    """Answers with the probability of churn alone; missing listed features give NaN."""

    def __init__(self, stored: LinearModel, names: list[str]):
        self.stored = stored
        self.places = [names.index(f) for f in stored.features]

    def scores(self, x: np.ndarray) -> np.ndarray:
        z = np.full(len(x), self.stored.intercept)
        for place, (_, weight) in zip(self.places, self.stored.weights, strict=True):
            z = z + weight * x[:, place]
        return 1 / (1 + np.exp(-z))

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.scores(x)


class LabelObject(ProbabilityObject):
    """Answers with its own label alone."""

    def predict(self, x: np.ndarray) -> np.ndarray:
        return (self.scores(x) > self.stored.threshold).astype(int)


class ClassifierObject(LabelObject):
    """Answers with its own label, and with the probability of each class."""

    def predict_proba(self, x: np.ndarray) -> np.ndarray:
        p = self.scores(x)
        return np.stack([1 - p, p], 1)


OBJECTS = {"probability": ProbabilityObject, "classifier": ClassifierObject, "label": LabelObject}


def score_with_model_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every stored model version as a Python object, score the raw batch with the
    loaded objects, and write one prediction file per model."""
    coefficients = read_table(spark, data_dir, "model_coefficients")
    names = feature_columns()
    root = new_run_dir(spark, "score_with_model_objects")
    stored = [load_linear_model(coefficients, r[0]) for r in coefficients.select("model_version").distinct().orderBy("model_version").collect()]
    objects = [(m.version, m.output_kind, bytearray(cloudpickle.dumps(OBJECTS[m.output_kind](m, names)))) for m in stored]
    spark.createDataFrame(objects, "model_version string, output_kind string, object binary").write.parquet(f"{root}/objects")
    vectors = split_features(featurize(read_table(spark, data_dir, "churn_raw"), materialize=True), key=KEY)
    out = None
    for saved in spark.read.parquet(f"{root}/objects").collect():
        path = f"{root}/predictions/{saved['model_version']}"
        predict_batch(vectors, lambda saved=saved: cloudpickle.loads(bytes(saved["object"])), key=KEY,
                      with_probability=saved["output_kind"] != "label").write.parquet(path)
        rows = spark.read.parquet(path).withColumn("model_version", F.lit(saved["model_version"]))
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    if out is None:
        raise ValueError("no model is stored")
    return out.select("model_version", KEY, "prediction", F.col("churn_probability").cast("double").alias("churn_probability"))


def score_feature_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature table as CSV and score customers from that export alone."""
    path = f"{new_run_dir(spark, 'score_feature_export')}/features.csv"
    write_csv(featurize(read_table(spark, data_dir, "churn_raw"), materialize=True), path)
    return score_exported_features(spark, path, model(spark, data_dir, PRODUCTION_MODEL))


def score_exported_features(spark: SparkSession, path: str, stored: LinearModel) -> DataFrame:
    """Score an exported feature table; fails when it or its key column is missing."""
    schema = T.StructType([T.StructField(KEY, T.StringType()), *[T.StructField(f, T.DoubleType()) for f in feature_columns()]])
    return score_linear(read_stage(spark, path, schema, "csv", required=[KEY, *stored.features]), stored)
