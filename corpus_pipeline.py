"""Prepare the table ``documents`` for language-model training, from raw texts to packed sequences.

Each stage takes the documents that the one before it kept. Every table between
stages is written as Parquet and read again, so a lost executor costs one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm import best_fit, jaccard_join, mixing, quality, substring_dedup
from parcelflow.llm.tables import ensure_checkpoints, read_table, saved


def _unused(name: str, docs: DataFrame) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    while name.lower() in {column.lower() for column in docs.columns}:
        name += "_"
    return name


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that the quality model, learned from the table ``labels``, rejects."""
    model = quality.learn(docs, read_table(spark, sf_dir, "labels"))
    # A column that already has the name of the score is set aside.
    aside = docs.withColumnRenamed("quality_score", _unused("quality_score", docs))
    return quality.score_quality(aside, model).filter(F.col("quality_score") >= quality.ACCEPTED).drop("quality_score").toDF(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of similar documents, the one with the smallest id.

    Rows are told apart by a number of their own, since ids may be missing or repeated.
    """
    row = _unused("row", docs)
    rows = saved(docs.withColumn(row, F.monotonically_increasing_id()))
    groups = jaccard_join.similar_groups(rows.select(F.col(row).alias("doc_id"), "text"))
    ids = rows.select(row, F.col("doc_id").isNull().alias("no_id"), "doc_id")
    first = groups.select(F.col("doc_id").alias(row), "component_id").join(ids, row).groupBy("component_id").agg(F.min(F.struct("no_id", "doc_id", row)).alias("first"))
    return rows.join(first.select(f"first.{row}"), row, "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has."""
    return substring_dedup.remove_repeats(docs).select(*docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents until the languages reach their shares; none is dropped."""
    return mixing.apply_mix(docs, docs.select("text", F.col("lang").alias("domain"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences, token ids included."""
    return best_fit.pack_documents(docs, with_ids=True)


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the result is the packed pieces."""
    ensure_checkpoints(spark)
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
