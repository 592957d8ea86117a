"""SQL text (DuckDB dialect) stating what the churn jobs compute.

The jobs themselves are DataFrame plans; these statements say the same thing in
plain SQL over the tables registered as views under their names (churn_raw,
prediction_archive, churn_outcomes, model_coefficients, feature_spec, landed_files).
Tests run both and compare. The helpers below spell out the field rules once.
"""

from __future__ import annotations

from tabscore.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN
from tabscore.operators.encode import indicator_name
from tabscore.plans.churn import (
    ADDON_FIELDS,
    CATEGORY_FIELDS,
    CATEGORY_LEVELS,
    FLAG_FIELDS,
    NO_INTERNET,
    RAW_FIELDS,
    feature_columns,
)

_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_DEC = DECIMAL_PATTERN.strip("^$")
_INT = INTEGER_PATTERN.strip("^$")


def q(name: str) -> str:
    """Quote an identifier."""
    return '"' + name.replace('"', '""') + '"'


def lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def sql_decimal(x: str) -> str:
    s = f"trim({x}, {_WS})"
    return f"(CASE WHEN regexp_full_match({s}, '{_DEC}') THEN TRY_CAST({s} AS DOUBLE) END)"


def sql_int(x: str) -> str:
    d = sql_decimal(x)
    return f"(CASE WHEN {d} > -2147483649 AND {d} < 2147483648 THEN CAST(trunc({d}) AS INTEGER) END)"


def sql_float(x: str) -> str:
    s = f"trim({x}, {_WS})"
    return f"(CASE WHEN regexp_full_match({s}, '{_DEC}') THEN CAST(TRY_CAST({s} AS FLOAT) AS DOUBLE) END)"


def sql_amount(x: str) -> str:
    return sql_float(f"nullif(replace({x}, ' ', ''), '')")


def sql_code(x: str, mapping: dict[str, int]) -> str:
    whens = " ".join(f"WHEN {x} = {lit(k)} THEN {v}" for k, v in mapping.items())
    return (f"(CASE {whens} WHEN regexp_full_match({x}, '{_INT}') "
            f"THEN TRY_CAST({x} AS INTEGER) END)")


def clean_select(src: str = "") -> str:
    """Select list of the cleaned 20 fields (clean_customer_fields rules)."""
    p = f"{src}." if src else ""
    out = []
    for c in RAW_FIELDS:
        x = f"{p}{q(c)}"
        if c in ("SeniorCitizen", "tenure"):
            e = sql_int(x)
        elif c == "MonthlyCharges":
            e = sql_float(x)
        elif c == "TotalCharges":
            e = sql_amount(x)
        elif c == "gender":
            e = sql_code(x, {"Male": 0, "Female": 1})
        elif c in FLAG_FIELDS:
            v = x
            if c == "MultipleLines":
                v = f"(CASE WHEN {x} = 'No phone service' THEN 'No' ELSE {x} END)"
            elif c in ADDON_FIELDS:
                v = f"(CASE WHEN {x} = {lit(NO_INTERNET)} THEN 'No' ELSE {x} END)"
            e = sql_code(v, {"Yes": 1, "No": 0})
        else:
            e = x
        out.append(f"{e} AS {q(c)}")
    return ",\n  ".join(out)


# Latest line per customerID (NULL keys are one group).
KEPT_CTE = """kept AS (
  SELECT * FROM churn_raw
  QUALIFY row_number() OVER (PARTITION BY customerID
                             ORDER BY landed_at DESC, landing_id DESC, line_no DESC) = 1
)"""

# One row per distinct (landing_id, line_no).
LINES_CTE = """lines AS (
  SELECT * FROM churn_raw
  QUALIFY row_number() OVER (PARTITION BY landing_id, line_no ORDER BY customerID) = 1
)"""


def features_ctes(src: str = "kept", batch: list[str] | None = None,
                  levels: dict | None = None, bounds_cte: str | None = None) -> str:
    """CTEs ``clean`` and ``feat``: the feature table of rows ``src`` (the
    churn_featurize rules). ``batch`` columns fit bounds per batch; ``bounds_cte``
    names a one-row CTE of saved bounds (tmin, tmax, mmin, mmax, cmin, cmax)."""
    batch = batch or []
    levels = CATEGORY_LEVELS if levels is None else levels
    bcols = "".join(f"{q(b)}, " for b in batch)
    group = f" GROUP BY {', '.join(q(b) for b in batch)}" if batch else ""
    fit = f"""bnd AS (
  SELECT {bcols}min(tenure) AS tmin, max(tenure) AS tmax, min(MonthlyCharges) AS mmin,
         max(MonthlyCharges) AS mmax, min(TotalCharges) AS cmin, max(TotalCharges) AS cmax
  FROM clean{group}
),""" if bounds_cte is None else ""
    bname = "bnd" if bounds_cte is None else bounds_cte
    join = (f"JOIN {bname} USING ({', '.join(q(b) for b in batch)})" if batch
            else f"CROSS JOIN {bname}")

    def scaled(c, lo, hi):
        return (f"CASE WHEN {hi} > {lo} THEN (CAST(clean.{q(c)} AS DOUBLE) - {lo}) / ({hi} - {lo}) "
                f"ELSE CAST(clean.{q(c)} AS DOUBLE) END AS {q(c)}")

    sel = [f"clean.{q(b)}" for b in batch] + ["clean.customerID"]
    for c in feature_columns({}):
        if c == "tenure":
            sel.append(scaled(c, "tmin", "tmax"))
        elif c == "MonthlyCharges":
            sel.append(scaled(c, "mmin", "mmax"))
        elif c == "TotalCharges":
            sel.append(scaled(c, "cmin", "cmax"))
        else:
            sel.append(f"clean.{q(c)}")
    for c in CATEGORY_FIELDS:
        for lvl in levels.get(c, []):
            sel.append(f"CASE WHEN clean.{q(c)} = {lit(lvl)} THEN 1 ELSE 0 END AS {q(indicator_name(c, lvl))}")
    extra = "".join(f"{q(b)}, " for b in batch)
    return f"""clean AS (
  SELECT {extra}{clean_select()}
  FROM {src}
),
{fit}
feat AS (
  SELECT {", ".join(sel)}
  FROM clean {join}
)"""


def score_ctes(version: str, feat: str = "feat", keys: list[str] | None = None,
               levels: dict | None = None) -> str:
    """CTE ``scored``: z of model ``version`` read from model_coefficients, per row
    of ``feat`` (NULL when a listed feature is NULL), with p = 1/(1+e^-z) and the
    label threshold of the version."""
    keys = keys or ["customerID"]
    names = feature_columns(levels)
    case = " ".join(f"WHEN {lit(n)} THEN CAST(f.{q(n)} AS DOUBLE)" for n in names)
    return f"""numbered AS (SELECT row_number() OVER () AS rid, * FROM {feat}),
coef AS (SELECT * FROM model_coefficients WHERE model_version = {lit(version)}),
terms AS (
  SELECT f.rid, c.weight, c.output_kind, c.label_threshold,
         CASE WHEN c.feature = '(intercept)' THEN 1.0 ELSE (CASE c.feature {case} END) END AS v
  FROM numbered f CROSS JOIN coef c
),
zs AS (
  SELECT rid, any_value(output_kind) AS kind, any_value(label_threshold) AS thr,
         CASE WHEN bool_or(v IS NULL) THEN NULL ELSE sum(weight * v) END AS z
  FROM terms GROUP BY rid
),
scored AS (
  SELECT {", ".join(f"f.{q(k)}" for k in keys)}, zs.z, zs.kind, zs.thr,
         1.0 / (1.0 + exp(-zs.z)) AS p
  FROM numbered f JOIN zs USING (rid)
)"""
