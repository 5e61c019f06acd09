"""Reading corpus tables, bounded broadcasts and small shared expressions."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a few numbers each that may be sent to every executor (some tens of MB).
BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def ensure_checkpoints(spark: SparkSession) -> None:
    """Use the cluster's ``spark.checkpoint.dir``; only a local session without one gets a private folder."""
    if spark.sparkContext.getCheckpointDir():
        return
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="corpus-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and cut from its lineage, as a Parquet table in the shared checkpoint folder.

    Parquet takes a fraction of the space of a checkpoint, which holds uncompressed rows.
    """
    spark = df.sparkSession
    ensure_checkpoints(spark)
    folder = f"{spark.sparkContext.getCheckpointDir()}/saved-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def small(df: DataFrame, rows: int | None = None) -> DataFrame:
    """A broadcast hint if ``df`` has few rows; otherwise Spark shuffles both sides.

    ``df`` should be saved, because its rows are counted here.
    """
    return F.broadcast(df) if (df.count() if rows is None else rows) <= BROADCAST_ROWS else df


#: Ids from here on stand for rows whose own id can't tell them apart.
REPLACED_IDS = 1 << 62


def with_own_ids(documents: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``documents`` with an id for each different row in place of doc_id, and (doc_id, own_id) of replaced ones.

    Missing ids and ids of several rows are replaced by a hash of id and text, so
    only rows that are equal in both share one. Replaced ids are larger than all
    others. The second table is None if nothing had to be replaced.
    """
    ids = documents.withColumn("doc_id", F.col("doc_id").cast("long"))
    again = saved(ids.groupBy("doc_id").agg(F.count("*").alias("rows")).filter("rows > 1 or doc_id is null").select("doc_id"))
    count = again.count()
    if not count:
        return ids, None
    unclear = again.filter("doc_id is not null").select("doc_id", F.lit(True).alias("unclear"))
    own = F.xxhash64("doc_id", "text").bitwiseAND(REPLACED_IDS - 1) + REPLACED_IDS
    marked = ids.join(small(unclear, count), "doc_id", "left").withColumn("own_id", F.when(F.col("unclear") | F.col("doc_id").isNull(), own).otherwise(F.col("doc_id")))
    replaced = saved(marked.filter(F.col("own_id") >= REPLACED_IDS).select("doc_id", "own_id").distinct())
    return marked.select(*[F.col("own_id").alias(c) if c == "doc_id" else F.col(c) for c in documents.columns]), replaced


def original_ids(table: DataFrame, column: str, replaced: DataFrame | None) -> DataFrame:
    """``table`` with the documents' ids in ``column`` again, after :func:`with_own_ids`."""
    if replaced is None:
        return table
    back = replaced.select(F.col("own_id").alias(column), F.col("doc_id").alias("original"))
    known = F.when(F.col(column) < REPLACED_IDS, F.col(column)).otherwise(F.col("original"))
    return table.join(small(back), column, "left").select(*[known.alias(c) if c == column else F.col(c) for c in table.columns])
