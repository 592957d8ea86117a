"""Scoring feature rows with a pre-trained model.

Two paths give the same output (key, prediction int, optional churn_probability):

* :func:`score_linear` evaluates a stored linear/logistic model as a native
  expression. The coefficients (one row per feature) are read once on the driver and
  inlined; the rows never leave the JVM.
* :func:`predict_batch` runs any Python model object with ``predict`` (and optionally
  ``predict_proba``) on Arrow batches inside the executors. This is the path for opaque pickled models.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTERCEPT = "(intercept)"
OUTPUT_KINDS = ("probability", "classifier", "label")


@dataclass(frozen=True)
class LinearModel:
    """A stored logistic model: z = intercept + sum(weight * feature), p = 1/(1+e^-z).

    ``output_kind`` says what the model reports: ``probability`` (label is
    p > threshold), ``classifier`` (its own label p > threshold, and p), ``label``
    (label only, z > 0)."""

    version: str
    output_kind: str
    threshold: float
    intercept: float
    weights: tuple[tuple[str, float], ...]

    @property
    def features(self) -> list[str]:
        return [f for f, _ in self.weights]


def load_linear_model(coefficients: DataFrame, version: str) -> LinearModel:
    """Read one model version from a coefficient table (model_version, output_kind,
    label_threshold, feature, weight). Fails when the version is absent or
    inconsistent."""
    rows = (
        coefficients.filter(F.col("model_version") == F.lit(version))
        .select("output_kind", "label_threshold", "feature", "weight")
        .collect()
    )
    if not rows:
        raise ValueError(f"model version {version!r} not found")
    kinds = {r["output_kind"] for r in rows}
    thresholds = {r["label_threshold"] for r in rows}
    if len(kinds) != 1 or len(thresholds) != 1:
        raise ValueError(f"model version {version!r} mixes output kinds or thresholds")
    kind = kinds.pop()
    if kind not in OUTPUT_KINDS:
        raise ValueError(f"model version {version!r} has unknown output kind {kind!r}")
    weights: dict[str, float] = {}
    intercept = 0.0
    for r in rows:
        if r["feature"] == INTERCEPT:
            intercept = float(r["weight"])
        else:
            weights[r["feature"]] = float(r["weight"])
    return LinearModel(version, kind, float(thresholds.pop()), intercept,
                       tuple(sorted(weights.items())))


def threshold_label(p: Column | str, threshold: float = 0.5) -> Column:
    """1 when the probability is strictly above ``threshold``, else 0; NULL and NaN
    give 0 (Spark orders NaN above every number, so it is excluded explicitly)."""
    p = F.col(p) if isinstance(p, str) else p
    return F.when(~F.isnan(p) & (p > F.lit(float(threshold))), F.lit(1)).otherwise(F.lit(0))


def linear_score(model: LinearModel) -> Column:
    """z for each row; NULL when any listed feature is NULL."""
    z = F.lit(model.intercept)
    for f, w in model.weights:
        z = z + F.lit(w) * F.col(f"`{f}`").cast("double")
    return z


def score_linear(
    df: DataFrame,
    model: LinearModel,
    key: str | Sequence[str] = "customerID",
    probability_col: str = "churn_probability",
) -> DataFrame:
    """Score every row. Output: key column(s), ``prediction`` int and, unless the model
    is label-only, ``probability_col`` double (NULL when a listed feature is NULL).
    Fails before any job when a listed feature column is missing."""
    keys = [key] if isinstance(key, str) else list(key)
    missing = [f for f in model.features + keys if f not in df.columns]
    if missing:
        raise ValueError(f"model {model.version!r}: columns missing from the features: {missing}")
    z = linear_score(model)
    key_cols = [F.col(f"`{k}`") for k in keys]
    if model.output_kind == "label":
        return df.select(*key_cols, threshold_label(z, 0.0).alias("prediction"))
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    scored = df.select(*key_cols, p.alias(probability_col))
    return scored.select(
        *key_cols,
        threshold_label(probability_col, model.threshold).alias("prediction"),
        F.col(probability_col),
    )


def top_contributions(df: DataFrame, model: LinearModel, n: int = 3, key: str = "customerID") -> DataFrame:
    """The features that raised the score of each row with label 1 most: ``key``,
    ``rank`` from 1 to at most ``n``, ``feature`` and its ``contribution``, weight times
    value. Only contributions above 0 count; equal ones are ranked by feature name. A
    row's features are ranked within the row, so nothing is shuffled."""
    z = linear_score(model)
    label = threshold_label(z, 0.0) if model.output_kind == "label" else threshold_label(
        F.lit(1.0) / (F.lit(1.0) + F.exp(-z)), model.threshold)
    parts = F.array(*[F.struct((-F.lit(w) * F.col(f"`{f}`").cast("double")).alias("lowered"), F.lit(f).alias("feature"))
                      for f, w in model.weights])
    top = F.slice(F.array_sort(F.filter(parts, lambda part: part["lowered"] < 0)), 1, n)
    return (df.where(label == 1).select(F.col(f"`{key}`"), F.posexplode(top).alias("place", "part"))
            .select(F.col(f"`{key}`"), (F.col("place") + 1).alias("rank"), "part.feature", (-F.col("part.lowered")).alias("contribution")))


# --- arbitrary Python models on Arrow batches -------------------------------------

def _model_outputs(model, x: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray | None]:
    """Label and optional probability for one batch, following the model's interface:
    ``predict_proba`` gives class-1 probabilities beside ``predict``'s own labels; a
    floating ``predict`` output is a probability labelled by ``threshold``; an
    integer output is a label only. Outputs wider than one column are rejected."""
    raw = np.asarray(model.predict(x))
    if raw.ndim == 2:
        if raw.shape[1] != 1:
            raise ValueError(f"model output has shape {raw.shape}; expected (n,) or (n, 1)")
        raw = raw[:, 0]
    if hasattr(model, "predict_proba"):
        proba = np.asarray(model.predict_proba(x), dtype="float64")
        if proba.ndim != 2 or proba.shape[1] < 2:
            raise ValueError(f"predict_proba output has shape {proba.shape}; expected (n, 2+)")
        return raw.astype("int64"), proba[:, 1]
    if np.issubdtype(raw.dtype, np.floating):
        p = raw.astype("float64")
        label = np.where(np.isnan(p), 0, (p > threshold).astype("int64"))
        return label, p
    return raw.astype("int64"), None


def predict_batch(
    df: DataFrame,
    load_model: Callable[[], object],
    key: str = "customerID",
    features: str = "features",
    with_probability: bool = True,
    threshold: float = 0.5,
    probability_col: str = "churn_probability",
    ship_by_value: bool = True,
) -> DataFrame:
    """Score an ``array<double>`` feature column with a Python model, batch by batch.

    ``load_model`` is called once, on Spark's driver, and each Python worker unpacks the model
    once; NULL features reach the model as NaN. A NaN score gives a NULL probability and
    label 0. ``with_probability=False`` gives the label-only layout.

    Executors may not be able to import the module that defines the loader and the
    model's class; with ``ship_by_value`` that module is pickled with the task
    instead of being imported there."""
    if key not in df.columns or features not in df.columns:
        raise ValueError(f"need columns {key!r} and {features!r}")
    if ship_by_value:
        module = sys.modules.get(getattr(load_model, "__module__", "") or "")
        if module is not None and module.__name__ != "__main__" and not module.__name__.startswith("pyspark"):
            cloudpickle.register_pickle_by_value(module)
    # Loaded once here and sent as bytes: workers need neither its file nor the library.
    shipped = df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(load_model()))
    fields = [T.StructField(key, df.schema[key].dataType), T.StructField("prediction", T.IntegerType())]
    if with_probability:
        fields.append(T.StructField(probability_col, T.DoubleType()))
    schema = T.StructType(fields)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A worker keeps the broadcast between tasks, and the model with it.
        if not hasattr(shipped, "model"):
            shipped.model = cloudpickle.loads(shipped.value)
        model = shipped.model
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack([np.asarray(v, dtype="float64") for v in pdf[features]])
            label, p = _model_outputs(model, x, threshold)
            out = pd.DataFrame({key: pdf[key].values, "prediction": label.astype("int32")})
            if with_probability:
                if p is None:
                    out[probability_col] = np.nan
                else:
                    out[probability_col] = np.where(np.isnan(p), np.nan, p)
            yield out

    out = df.select(key, features).mapInPandas(run, schema)
    if with_probability:
        out = out.withColumn(probability_col, F.nanvl(F.col(probability_col), F.lit(None).cast("double")))
    return out
