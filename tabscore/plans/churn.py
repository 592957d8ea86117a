"""The churn-scoring preset: the only module that knows the customer columns.

A raw extract has 20 customer text fields plus landing details. ``featurize`` turns a
batch of raw lines into the 27-column feature table (key + 26 numeric features):

1. cast and clean the text fields (:func:`clean_fields`),
2. keep the latest line per customerID (per batch when batches are given),
3. one-hot encode the three category fields with the documented levels,
4. min-max scale tenure and both charges with bounds fitted on the kept rows.

All of it is one lazy plan: one shuffle for the deduplication, projections, and one
aggregate for the bounds as a scalar subquery. Left lazy, the subquery repeats the
deduplication over the columns it needs; batch jobs pass ``materialize=True`` so the
cleaned latest lines are stored once and both the fit and the features read
them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscore.functions.text import (
    collapse_value,
    encode_mapping,
    parse_float32,
    parse_int_trunc,
    parse_numeric_text,
)
from tabscore.operators.dedup import latest_per_key
from tabscore.operators.encode import indicator_name, min_max_scale, one_hot
from tabscore.operators.fit import (
    FeatureSpec,
    bounds_table,
    check_level_counts,
    lazy_bounds,
    level_counts,
    load_spec,
    with_batch_bounds,
)
from tabscore.session import stored

KEY = "customerID"

# The 20 customer fields of a raw extract, in file order.
RAW_FIELDS = [
    "customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure",
    "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup",
    "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies", "Contract",
    "PaperlessBilling", "PaymentMethod", "MonthlyCharges", "TotalCharges",
]

# Landing details carried beside every raw line.
LANDING_FIELDS = [
    ("landing_id", T.LongType()),
    ("source_file", T.StringType()),
    ("line_no", T.LongType()),
    ("extracted_at", T.TimestampType()),
    ("landed_at", T.TimestampType()),
]

RAW_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_FIELDS])
RAW_SCHEMA = T.StructType(
    RAW_TEXT_SCHEMA.fields + [T.StructField(n, t) for n, t in LANDING_FIELDS]
)

# Order in which the latest line of a customer is chosen; (landing_id, line_no)
# identifies a line, so the order is total.
LATEST_ORDER = ["landed_at", "landing_id", "line_no"]
LINE_KEY = ["landing_id", "line_no"]

INT_FIELDS = ["SeniorCitizen", "tenure"]
FLOAT_FIELDS = ["MonthlyCharges"]
AMOUNT_FIELDS = ["TotalCharges"]

# Yes/No fields encoded as 1/0.
FLAG_FIELDS = [
    "Partner", "Dependents", "PhoneService", "MultipleLines", "OnlineSecurity",
    "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies",
    "PaperlessBilling",
]
FLAG_CODES = {"Yes": 1, "No": 0}
GENDER_CODES = {"Male": 0, "Female": 1}

# Service values that mean "No" for the feature: the phone line field and the six
# internet add-ons.
NO_PHONE = ("MultipleLines", "No phone service")
ADDON_FIELDS = [
    "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies",
]
NO_INTERNET = "No internet service"

# Documented levels of the three category fields, in code-point order.
CATEGORY_LEVELS = {
    "InternetService": ["DSL", "Fiber optic", "No"],
    "Contract": ["Month-to-month", "One year", "Two year"],
    "PaymentMethod": ["Bank transfer", "Credit card", "Electronic check", "Mailed check"],
}
CATEGORY_FIELDS = list(CATEGORY_LEVELS)
SCALED_FIELDS = ["tenure", "MonthlyCharges", "TotalCharges"]

# Non-category fields in file order (the key first), then the indicators.
BASE_FEATURES = [c for c in RAW_FIELDS if c not in CATEGORY_FIELDS]


def feature_columns(levels: Mapping[str, Sequence[str]] | None = None) -> list[str]:
    """The 26 (or, with other levels, more) feature names in table order."""
    levels = CATEGORY_LEVELS if levels is None else levels
    return [c for c in BASE_FEATURES if c != KEY] + [
        indicator_name(c, lvl) for c in CATEGORY_FIELDS for lvl in levels.get(c, [])
    ]


def clean_fields(df: DataFrame) -> DataFrame:
    """Typed values of every customer field, other columns untouched: integers
    truncated, charges at float precision, service values collapsed to 'No', flags
    and gender as 1/0 (integer text kept, anything else NULL). customerID and the
    three category fields stay text. One projection."""
    exprs = {}
    for c in INT_FIELDS:
        exprs[c] = parse_int_trunc(F.col(c))
    for c in FLOAT_FIELDS:
        exprs[c] = parse_float32(F.col(c))
    for c in AMOUNT_FIELDS:
        exprs[c] = parse_numeric_text(F.col(c))
    for c in FLAG_FIELDS:
        src = F.col(c)
        if c == NO_PHONE[0]:
            src = collapse_value(src, NO_PHONE[1], "No")
        elif c in ADDON_FIELDS:
            src = collapse_value(src, NO_INTERNET, "No")
        exprs[c] = encode_mapping(src, FLAG_CODES)
    exprs["gender"] = encode_mapping(F.col("gender"), GENDER_CODES)
    return df.withColumns(exprs)


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per (landing_id, line_no). Rows equal there are replayed copies, so any
    one may stay; planned like :func:`latest_lines`, with the per-task limit applied
    before the shuffle."""
    return latest_per_key(raw, LINE_KEY, ["landed_at"])


def latest_lines(raw: DataFrame, batch: Sequence[str] = ()) -> DataFrame:
    """The latest raw line per customerID (per batch when ``batch`` columns are given)."""
    return latest_per_key(raw, list(batch) + [KEY], LATEST_ORDER)


def featurize(
    raw: DataFrame,
    spec: FeatureSpec | None = None,
    batch: Sequence[str] = (),
    keep: Sequence[str] = (),
    materialize: bool = False,
) -> DataFrame:
    """Raw lines -> feature table (``batch`` columns, ``keep`` columns, customerID and
    the features).

    With ``materialize`` the cleaned latest lines are stored once in the shared
    folder (this runs a job now): fitting and applying then read that table instead
    of each deduplicating the raw input. Lines are cleaned before the deduplication, as
    typed values take less room in its sorts and its shuffle than their texts.

    Without ``spec`` the documented levels are used and bounds are fitted on the kept
    rows of each batch (of the whole table when ``batch`` is empty). With ``spec`` its
    levels and bounds are applied as given: unseen levels give all zeros and scaling
    is not clipped."""
    kept = latest_cleaned(clean_fields(raw), batch, keep)
    if materialize:
        kept = stored(kept, "latest-lines")
    return features_of(kept, spec, batch)


def latest_cleaned(cleaned: DataFrame, batch: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """The latest line per customer (and batch) of lines whose fields are cleaned, with the
    columns that features are made of."""
    return latest_lines(cleaned, batch).select(*batch, *[c for c in keep if c not in batch], *BASE_FEATURES, *CATEGORY_FIELDS)


def features_of(kept: DataFrame, spec: FeatureSpec | None = None, batch: Sequence[str] = ()) -> DataFrame:
    """The feature table of the cleaned latest lines ``kept``; see :func:`featurize`."""
    levels = CATEGORY_LEVELS if spec is None else {c: spec.levels.get(c, []) for c in CATEGORY_FIELDS}
    if spec is not None:
        bounds = {c: spec.bounds.get(c, (None, None)) for c in SCALED_FIELDS}
    elif batch:
        kept, bounds = with_batch_bounds(kept, SCALED_FIELDS, batch)
    else:
        bounds = lazy_bounds(kept, SCALED_FIELDS)
    scaled = min_max_scale(kept, bounds)
    scaled = scaled.drop(*[c for c in scaled.columns if c.startswith("__bound_")])
    # Documented levels keep their plain names; others that read alike get a suffix.
    levels = {c: sorted(found, key=lambda level: level not in CATEGORY_LEVELS[c]) for c, found in levels.items()}
    return one_hot(scaled, levels, on_collision="suffix")


def fit_spec_frame(raw: DataFrame, spec_id: str, fitted_at: dt.datetime | Column) -> DataFrame:
    """The levels and bounds of a raw batch in the saved-spec layout: a 'level' row per
    distinct non-NULL category value of the latest lines, a 'bound' row per scaled
    field. Computed as distributed aggregates; nothing reaches the driver."""
    kept = clean_fields(latest_lines(raw))
    fitted = fitted_at if isinstance(fitted_at, Column) else F.lit(fitted_at).cast("timestamp")
    levels = kept.select(
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in CATEGORY_FIELDS
        ]))
    ).filter(F.col("level").isNotNull()).distinct().select(
        F.lit(spec_id).alias("spec_id"), fitted.alias("fitted_at"), "column_name",
        F.lit("level").alias("kind"), "level",
        F.lit(None).cast("double").alias("min_value"), F.lit(None).cast("double").alias("max_value"),
    )
    bounds = bounds_table(kept, SCALED_FIELDS).select(
        F.lit(spec_id).alias("spec_id"), fitted.alias("fitted_at"), "column_name",
        F.lit("bound").alias("kind"), F.lit(None).cast("string").alias("level"),
        "min_value", "max_value",
    )
    return levels.unionByName(bounds)


def fit_spec(raw: DataFrame, spec_id: str = "fitted") -> FeatureSpec:
    """Fit the levels and bounds of a raw batch and return them as a
    :class:`FeatureSpec`, to score later batches with the same feature definition.
    Only the fitted values (bounded by the level guard's limit) reach the driver."""
    check_level_counts(level_counts(clean_fields(latest_lines(raw)), CATEGORY_FIELDS))
    rows = fit_spec_frame(raw, spec_id, F.current_timestamp())
    return load_spec(rows, spec_id)
