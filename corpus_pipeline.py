"""Cleaning a document corpus into packed training sequences.

Each stage takes (spark, documents, folder of tables) and returns what the next
one reads.  ``run`` stores the result of every stage as Parquet, so a lost
executor or a failed stage never repeats the stages before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurekit.llm import packing, quality_model, quality_rules, repeated_passages, shingle_join
from lurekit.operators.reuse import materialize
from lurekit.plans.tables import read_table, work_dir


def accept_by_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learned from the labelled ones, accepts; all if none is labelled."""
    model = quality_model.fit_quality(docs, read_table(spark, sf_dir, "labels"), "doc_id", "text", "quality", ["n_chars"])
    if not model.learned:
        return docs
    return quality_model.score_quality(docs, model, "text", ["n_chars"]).where(F.col("quality_score") >= quality_model.ACCEPTED).drop("quality_score")


def accept_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the weighed quality rules keep."""
    measured = quality_rules.measure(docs, "text")
    odds = quality_rules.fit_votes(measured)
    return quality_rules.judge(measured, odds).where("kept").select(*docs.columns)


def ids_of_several_texts(docs: DataFrame) -> DataFrame:
    """Ids that rows with different texts share, so that they name no single document."""
    text = F.xxhash64("text")
    return materialize(docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(text).alias("low"), F.max(text).alias("high")).where("low != high").select("doc_id"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates; repeated rows of it are one.

    Rows without an id, and all texts of an id that has several, are kept.
    """
    named = docs.where("doc_id is not null")
    first = shingle_join.link_documents(named).where("doc_id = component_id").select("doc_id")
    kept = materialize(first.union(ids_of_several_texts(docs)).distinct())
    return named.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns).union(docs.where("doc_id is null"))


def cut_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the long passages that an earlier document also has.

    Texts without an id of their own stay whole.
    """
    several, named = ids_of_several_texts(docs), docs.where("doc_id is not null")
    if not several.isEmpty():
        named = named.join(several, "doc_id", "left_anti")
    shorter = repeated_passages.cut_repeats(docs, repeated_passages.find_repeats(named))
    return shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their places in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality model", accept_by_model),
    ("quality rules", accept_by_rules),
    ("near duplicates", keep_one_of_each_group),
    ("shared passages", cut_shared_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
