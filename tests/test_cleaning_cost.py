"""Cleaning and staging move and read each row no more often than they must."""

import re
import tempfile

from parcelflow.operators.dedupe import keep_first_per_key
from parcelflow.plans import pipeline
from parcelflow.plans.models import StarSchema
from parcelflow.sources.feeds import TASK_BYTES, prepare_session
from parcelflow.sources.tables import Warehouse
from tests import dirty_batch


def test_dedupe_shuffles_each_column_once(spark, capsys):
    rows = spark.createDataFrame([("a", None, "x"), ("a", 2, "z"), ("a", 2, "y"), ("b", None, None)], "k string, n int, t string")
    kept = keep_first_per_key(rows, ["k"], ["n"])
    assert sorted(map(tuple, kept.collect())) == [("a", 2, "y"), ("b", None, None)]
    kept.explain()
    partial = next(line for line in capsys.readouterr().out.splitlines() if "partial_min" in line)
    assert len(re.findall(r", t#\d+", partial.split("partial_min")[1])) == 1


def test_staging_cleans_the_deliveries_once(spark):
    star = StarSchema(dirty_batch.feeds(spark))
    wh = pipeline.stage_all_batches(Warehouse(spark, tempfile.mkdtemp(prefix="parcelflow-once-")), star)
    assert star.processed_deliveries.inputFiles()
    assert wh.table("stg_deliveries").count() == star.processed_deliveries.count() > 0


def test_tasks_after_a_shuffle_stay_small_unless_set(spark):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    other = spark.newSession()
    other.conf.set(size, "32m")
    assert prepare_session(other).conf.get(size) == "32m"
    assert prepare_session(spark.newSession()).conf.get(size) == TASK_BYTES
