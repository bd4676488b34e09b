"""What the jobs' steps leave on disk, and how many tasks they get."""

from __future__ import annotations

import glob
import time

from serialstore import session
from serialstore.session import WorkTables, enough_partitions


def test_saved_tables_leave_no_shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    files = lambda: {f for folder in folders for f in glob.glob(f"{folder}/*/shuffle_*")}
    before, work = files(), WorkTables(spark, "test")
    saved, end = work.save(spark.range(1000).repartition("id")), time.monotonic() + 10
    while files() - before and time.monotonic() < end:
        time.sleep(0.1)  # Spark deletes them in the background.
    assert not files() - before
    assert saved.count() == 1000
    work.drop()


def test_large_tables_get_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 10)
    df, name = spark.range(95), "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(name, None)
    with enough_partitions(df):
        assert spark.conf.get(name) == "10"
        assert ", 10)" in df.repartitionByRange("id")._jdf.queryExecution().toString()
    assert spark.conf.get(name, None) == before
