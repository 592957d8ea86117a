"""Dated histories of customers' raw attributes and of their payment method changes.

A customer's lines are ordered by (landed_at, landing_id, line_no). A new version
starts where any of the 20 fields differs from the previous line. Previous-line
lookups and version numbering are segmented by (landed_at, landing_id, line block),
so a key holding a large share of all lines is processed by many tasks. The full history
segments only such keys; all others need a single shuffle by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabscore.functions.text import values_digest
from tabscore.operators.history import segmented_previous, segmented_scan
from tabscore.plans.churn import KEY, LINE_KEY, RAW_FIELDS, distinct_lines
from tabscore.session import read_table

# Lines of one landing are cut into blocks of this many line numbers for segmenting.
SEGMENT_LINES = 100_000

# Stands for the 20 fields of a line wherever lines are only compared.
DIGEST = "__digest"

VERSION_COLUMNS = ["customerID", "version_no", "valid_from", "valid_to", "is_current",
                   "Contract", "PaymentMethod", "MonthlyCharges", "tenure"]


def _forward():
    return [F.col("landed_at"), F.col("landing_id"), F.col("line_no")]


def _segment():
    return [F.col("landed_at"), F.col("landing_id"), F.floor(F.col("line_no") / SEGMENT_LINES)]


def distinct_keyed_lines(raw: DataFrame) -> DataFrame:
    """Distinct (landing_id, line_no) lines with a non-NULL customerID."""
    return distinct_lines(raw.filter(F.col(KEY).isNotNull()))


def version_history(lines: DataFrame) -> DataFrame:
    """Versions of each customer's 20 fields over distinct keyed lines: one row per
    version with version_no, valid_from, valid_to, is_current and the fields and
    (landing_id, line_no) of its first line (kept so later landings can be merged).

    Lines are compared by a digest of their fields. Lines that bring it as ``DIGEST`` may
    leave out fields, which the result then lacks too."""
    if DIGEST not in lines.columns:
        lines = lines.withColumn(DIGEST, values_digest(RAW_FIELDS))
    fields = [c for c in RAW_FIELDS if c in lines.columns]
    lines = lines.select(*fields, DIGEST, "landing_id", "line_no", "landed_at")
    marked = segmented_previous(lines, KEY, _forward(), _segment(), F.col(DIGEST), "__prev", "__first")
    starts = marked.filter(F.col("__first") | (F.col("__prev") != F.col(DIGEST))).drop("__prev", "__first", DIGEST)
    # Among version starts: number them and take the next start's landing time.
    scanned = segmented_scan(starts, KEY, _forward(), _segment(), F.col("landed_at"))
    return scanned.select(
        KEY, F.col("seq").cast("int").alias("version_no"),
        F.col("landed_at").alias("valid_from"), F.col("next").alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
        *[c for c in fields if c != KEY], "landing_id", "line_no",
    )


def short_histories(lines: DataFrame) -> DataFrame:
    """As :func:`version_history`, with the ``VERSION_COLUMNS`` alone, for lines that bring
    their ``DIGEST`` and whose customers have few enough lines each for one task."""
    along = Window.partitionBy(KEY).orderBy(*_forward())
    marked = lines.withColumns({"__prev": F.lag(DIGEST).over(along), "__line": F.row_number().over(along)})
    starts = marked.filter((F.col("__line") == 1) | (F.col("__prev") != F.col(DIGEST)))
    numbered = starts.withColumns({
        "version_no": F.row_number().over(along), "valid_from": F.col("landed_at"), "valid_to": F.lead("landed_at").over(along)})
    return numbered.withColumn("is_current", F.col("valid_to").isNull()).select(*VERSION_COLUMNS)


def full_history(raw: DataFrame, long_history: int = SEGMENT_LINES) -> DataFrame:
    """The versions of all customers in ``raw``, as ``VERSION_COLUMNS``. Customers with more
    than ``long_history`` lines, few by necessity, are processed in segments."""
    raw = raw.filter(F.col(KEY).isNotNull())
    long = F.broadcast(raw.groupBy(KEY).count().filter(F.col("count") > long_history).select(KEY))

    def lines(how: str) -> DataFrame:
        return distinct_lines(raw.join(long, KEY, how).select(
            *[c for c in RAW_FIELDS if c in VERSION_COLUMNS], values_digest(RAW_FIELDS).alias(DIGEST), *LINE_KEY, "landed_at"))

    return short_histories(lines("left_anti")).unionByName(version_history(lines("left_semi")).select(*VERSION_COLUMNS))


def merge_versions(stored: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Merge newly landed lines into a stored version table (as produced by
    :func:`version_history`): for customers with new lines the current version is
    closed when a line changes any field and new versions are appended; other
    customers are untouched. Lines already merged are recognised by (landing_id,
    line_no), so merging the same landing twice changes nothing."""
    new_lines = distinct_keyed_lines(new_lines).select(*RAW_FIELDS, "landing_id", "line_no", "landed_at")
    affected = new_lines.select(KEY).distinct()
    # Each stored version stands in for its run of identical lines.
    pseudo = stored.join(affected, KEY, "left_semi").select(
        *RAW_FIELDS, "landing_id", "line_no", F.col("valid_from").alias("landed_at"))
    lines = pseudo.unionByName(new_lines).dropDuplicates(LINE_KEY)
    untouched = stored.join(affected, KEY, "left_anti")
    return untouched.unionByName(version_history(lines))


def customer_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dated version history of every customer's raw attributes over all landed
    lines, with the raw Contract, PaymentMethod, MonthlyCharges and tenure of each
    version's first line."""
    return full_history(read_table(spark, data_dir, "churn_raw"))


_ORDER_SQL = "ORDER BY landed_at, landing_id, line_no"
_FIELDS_SQL = ", ".join(f'"{c}"' for c in RAW_FIELDS)

CUSTOMER_ATTRIBUTE_HISTORY_SQL = f"""WITH lines AS (
  SELECT * FROM churn_raw WHERE customerID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY landing_id, line_no ORDER BY landed_at) = 1),
m AS (SELECT *, lag(struct_pack({", ".join(f'"{c}" := "{c}"' for c in RAW_FIELDS)}))
               OVER (PARTITION BY customerID {_ORDER_SQL}) AS prev,
             struct_pack({", ".join(f'"{c}" := "{c}"' for c in RAW_FIELDS)}) AS cur,
             row_number() OVER (PARTITION BY customerID {_ORDER_SQL}) AS rn FROM lines),
s AS (SELECT * FROM m WHERE rn = 1 OR prev IS DISTINCT FROM cur)
SELECT customerID, CAST(row_number() OVER (PARTITION BY customerID {_ORDER_SQL}) AS INTEGER) AS version_no,
       landed_at AS valid_from, lead(landed_at) OVER (PARTITION BY customerID {_ORDER_SQL}) AS valid_to,
       lead(landed_at) OVER (PARTITION BY customerID {_ORDER_SQL}) IS NULL AS is_current,
       Contract, PaymentMethod, MonthlyCharges, tenure
FROM s"""


def payment_method_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a customer's exact PaymentMethod text between consecutive
    distinct lines (NULL against a value is a change)."""
    lines = distinct_keyed_lines(read_table(spark, data_dir, "churn_raw")).select(
        KEY, "landing_id", "line_no", "landed_at", "PaymentMethod")
    marked = segmented_previous(lines, KEY, _forward(), _segment(), F.col("PaymentMethod"),
                                "from_method", "__first")
    changes = marked.filter(~F.col("__first") & ~F.col("from_method").eqNullSafe(F.col("PaymentMethod")))
    return changes.select(KEY, "landing_id", "line_no", F.col("landed_at").alias("changed_at"),
                          "from_method", F.col("PaymentMethod").alias("to_method"))


PAYMENT_METHOD_CHANGES_SQL = f"""WITH lines AS (
  SELECT * FROM churn_raw WHERE customerID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY landing_id, line_no ORDER BY landed_at) = 1),
m AS (SELECT *, lag(PaymentMethod) OVER (PARTITION BY customerID {_ORDER_SQL}) AS from_method,
             row_number() OVER (PARTITION BY customerID {_ORDER_SQL}) AS rn FROM lines)
SELECT customerID, landing_id, line_no, landed_at AS changed_at, from_method, PaymentMethod AS to_method
FROM m WHERE rn > 1 AND from_method IS DISTINCT FROM PaymentMethod"""
