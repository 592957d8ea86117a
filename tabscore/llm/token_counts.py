"""Exact token counts for every context limit, from one histogram of text lengths.

A text counts by its number of tokens. From the histogram, sums over the longer texts
tell for any limit how many texts it cuts and how many tokens remain, without reading
the texts again.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.llm.tokens import id_blocks, shared_encoding
from tabscore.llm.workspace import Workspace
from tabscore.operators.rank import running_sum
from tabscore.session import read_table


def length_histogram(docs: DataFrame, text_col: str = "text", tokenizer_path: str | None = None) -> DataFrame:
    """``tokens`` and the number of ``documents`` with that many. NULL and empty texts
    have 0 tokens; repeated rows count each time."""
    tokenizer = shared_encoding(docs.sparkSession, tokenizer_path)

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        return pd.Series([sum(map(len, id_blocks(tokenizer.value, t))) for t in texts], dtype="int64")

    return (docs.select(tokens(F.col(f"`{text_col}`").cast("string")).alias("tokens"))
            .groupBy("tokens").agg(F.count("*").alias("documents")))


def context_limits(histogram: DataFrame, space: Workspace) -> DataFrame:
    """Per length that occurs, taken as a context limit: ``documents`` of that length,
    ``documents_within`` the limit and their ``share`` (a quantile), ``documents_cut``,
    ``total_tokens`` of all texts, and ``kept_tokens`` after cutting each at the limit.

    A limit L between two rows keeps the lower row's ``kept_tokens`` plus (L - its
    length) for each of its ``documents_cut``. No texts give no rows."""
    rows = space.store(histogram.withColumn("sum", F.col("tokens") * F.col("documents")), "histogram")
    total = rows.agg(F.coalesce(F.sum("documents"), F.lit(0)).alias("n"), F.coalesce(F.sum("sum"), F.lit(0)).alias("t")).first()
    longest_first = [-F.col("tokens")]
    longer = running_sum(rows, [], longest_first, F.col("documents"), "documents_cut", inclusive=False)
    longer = running_sum(longer, [], longest_first, F.col("sum"), "tokens_cut", inclusive=False)
    within = F.lit(total["n"]) - F.col("documents_cut")
    return longer.select(
        F.col("tokens").alias("context_limit"), "documents", within.alias("documents_within"), (within / total["n"]).alias("share"),
        "documents_cut", F.lit(total["t"]).alias("total_tokens"),
        (F.lit(total["t"]) - F.col("tokens_cut") + F.col("tokens") * F.col("documents_cut")).alias("kept_tokens"))


def document_token_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals, quantiles and truncated totals of all documents for every context limit."""
    return context_limits(length_histogram(read_table(spark, data_dir, "documents")), Workspace(spark, "token-counts"))
