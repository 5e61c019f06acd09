"""Parquet storage of processed batches, staging tables and models.

Processed batches, staging tables and models are catalog tables whose data
sits in a fresh folder per version; a processed batch is one table per
dataset and date, so rewriting a date replaces exactly that date, reruns
never double rows and other dates are untouched. Nothing is deleted: a
superseded version simply stops being referenced.

Every table A new version is written completely first and then the
table is repointed with ``ALTER TABLE ... SET LOCATION``, so a reader sees the
old or the new version, never a half-written one. One writer at a time is
assumed, as for any daily batch.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelflow.operators.joins import broadcast_if_small, declare_row_bound
from parcelflow.schemas import STAGING_TABLES


def shared_work_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A local session that names none gets a private folder. On a cluster that is
    an error, because executors cannot see one another's folders.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="parcelflow-")
        spark.sparkContext.setCheckpointDir(configured)
        configured = spark.sparkContext.getCheckpointDir() or configured
    return configured.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared work root for one run of a job."""
    return f"{shared_work_root(spark)}/parcelflow/{purpose}-{uuid.uuid4().hex[:12]}"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` in the target shape: columns matched by name ignoring case, a missing
    column becomes NULL, extra columns are dropped, values cast to the target types."""
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = by_lower.get(field.name.lower())
        value = F.col(f"`{src}`") if src is not None else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_batch(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A processed batch stored at ``path``, in the target shape (see :func:`conform`)."""
    return conform(spark.read.parquet(path), schema)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Warehouse:
    """Staging tables and models of one warehouse folder, held in a catalog database."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        # Row count of each table version this object published, observed while writing.
        self.row_counts: dict[str, int] = {}
        self.database = database or f"parcelflow_{uuid.uuid4().hex[:10]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/catalog'")

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def ensure_staging_tables(self) -> None:
        """Create the five typed staging tables if absent; existing data is kept."""
        for name, (schema, _) in STAGING_TABLES.items():
            if not self.exists(name):
                self.spark.sql(
                    f"CREATE TABLE {self.qualified(name)} ({_ddl(schema)}) USING parquet "
                    f"LOCATION '{self._new_location(name)}'"
                )
                self.row_counts[name] = 0

    def table(self, name: str) -> DataFrame:
        """The table's current version; its row count, when known, is declared as its bound."""
        df = self.spark.table(self.qualified(name))
        if name in self.row_counts:
            declare_row_bound(df, self.row_counts[name])
        return df

    def _new_location(self, name: str) -> str:
        return f"{self.root}/tables/{name}/v-{uuid.uuid4().hex[:12]}"

    def replace(self, name: str, df: DataFrame, observe: dict[str, F.Column] | None = None) -> dict:
        """Publish ``df`` as the table's new version (written in full before the switch).

        Rows are counted while they are written (and any ``observe`` metrics
        computed), with no second pass; the metrics are returned.
        """
        location = self._new_location(name)
        obs = Observation(f"{name}_{uuid.uuid4().hex[:8]}")
        metrics = {"rows": F.count(F.lit(1)), **(observe or {})}
        df.observe(obs, *[v.alias(k) for k, v in metrics.items()]).write.mode("errorifexists").parquet(location)
        seen = dict(obs.get)
        self.row_counts.pop(name, None)
        if self.exists(name):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(self.qualified(name))
        else:
            self.spark.sql(
                f"CREATE TABLE {self.qualified(name)} USING parquet LOCATION '{location}'"
            )
        self.row_counts[name] = int(seen["rows"])
        return seen

    @staticmethod
    def batch_table(dataset: str, batch_date) -> str:
        return f"processed_{dataset}_{str(batch_date).replace('-', '')}"

    def write_batch(self, dataset: str, batch_date, df: DataFrame) -> None:
        """Publish one dataset's processed batch for a date, replacing that date only."""
        body = df.drop("batch_date") if "batch_date" in df.columns else df
        self.replace(self.batch_table(dataset, batch_date), body)

    def read_batch(self, dataset: str, batch_date, schema: T.StructType) -> DataFrame:
        """One processed batch in the target shape (see :func:`conform`)."""
        return conform(self.table(self.batch_table(dataset, batch_date)), schema)

    def upsert(self, name: str, source: DataFrame, keys: Sequence[str]) -> int:
        """Merge ``source`` into the table by ``keys``; returns the rows applied.

        A matched key takes every source value, NULLs included; new keys are
        inserted; other rows stay. An empty source changes nothing. A NULL or
        repeated source key raises before anything is written.
        """
        target = self.table(name)
        src = source.select(*target.columns)
        stats = src.agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])).alias("null_keys"),
            F.count_distinct(F.struct(*keys)).alias("distinct_keys"),
            F.coalesce(F.sum(F.octet_length(F.concat_ws("", *[F.col(k).cast("string") for k in keys]))), F.lit(0)).alias("key_bytes"),
        ).first()
        if stats["n"] == 0:
            return 0
        if stats["null_keys"] or stats["distinct_keys"] != stats["n"]:
            raise ValueError(f"upsert into {name}: source keys must be non-null and unique")
        # A small batch goes to the table's rows, so that these need not be shuffled.
        replaced = broadcast_if_small(declare_row_bound(src.select(*keys), stats["n"], stats["key_bytes"]))
        merged = target.join(replaced, list(keys), "left_anti").unionByName(src)
        self.replace(name, merged)
        return int(stats["n"])
