"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before kept and is written before the next
one reads it, so a lost executor or a failed stage costs only its own work. All but the
last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.llm import language_id, mixing, packing, pii, simhash
from tabscore.llm.workspace import Workspace
from tabscore.session import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in none of the languages of the labelled ones: NULL texts, texts
    without letters, and those the calibrated model rejects. With no labels at all, every
    text that has letters stays."""
    model = language_id.fit_language_model(docs)
    found = language_id.identified(spark, model, F.col("text"))
    return docs.withColumn("__found", found).where(~F.col("__found.rejected")).drop("__found")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each SimHash group, that with the smallest id. Rows without id, or
    with one that others have too, are told apart by their fingerprints."""
    space = Workspace(spark, "stage-simhash")
    groups = simhash.simhash_groups(docs, space)
    first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    others = space.store(groups.where(~first).select("doc_id").distinct(), "others")
    again = space.store(docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select("doc_id"), "repeated-ids")
    own_id = F.coalesce(F.col("doc_id").cast("string"), F.lit("none")).alias("__id")
    rows, again = docs.withColumn("__id", own_id), again.select(own_id)
    single = rows.join(again, "__id", "left_anti").join(others, "doc_id", "left_anti")
    chosen = (groups.where(first).withColumn("__id", own_id).join(again, "__id", "left_semi")
              .select("__id", F.col("fingerprint").alias("__print"), F.col("group").alias("__group")).distinct())
    several = (rows.join(again, "__id", "left_semi").withColumn("__print", simhash.fingerprints(F.col("text")))
               .join(chosen, ["__id", "__print"]).dropDuplicates(["__group"]))
    return single.select(*docs.columns).unionByName(several.select(*docs.columns))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace identifiers by their kind in brackets; no document goes."""
    redacted = pii.redact(docs, Workspace(spark, "stage-personal-data"))
    return redacted.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else redacted


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring sources to their target weights: documents are left out, kept, or repeated
    as a second row."""
    return mixing.mixed(docs, Workspace(spark, "stage-mixing"))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 2048 tokens."""
    return packing.pack_documents(docs, Workspace(spark, "stage-packing"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("personal data", without_personal_data),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    space = Workspace(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = space.store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
