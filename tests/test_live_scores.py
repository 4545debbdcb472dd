"""Bucketed tables rewrite only what changed; live scores go on after a stop."""

import os
import shutil

import pytest
from frames import assert_same_frames, data_dir
from pyspark.sql import functions as F

from churnlens.plans.features import feature_job
from churnlens.plans.serving import subscriber_churn_scores
from churnlens.plans.training import store_baseline_run
from churnlens.streaming.buckets import BucketedTable
from churnlens.streaming.scores import LiveScores


def test_update_of_one_key_rewrites_one_bucket(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), "msno string, n bigint", buckets=8)
    assert table.read().count() == 0
    table.replace(range(8), spark.range(100).select(F.col("id").cast("string").alias("msno"), F.lit(1).cast("long").alias("n")))
    before, reader = table.folders(), table.read()
    changed = table.upsert(spark.createDataFrame([("7", 5)], "msno string, n bigint"))
    after = table.folders()
    assert len(changed) == 1 and [b for b in after if after[b] != before[b]] == changed
    assert reader.agg(F.sum("n")).first()[0] == 100  # a reader of the version before still sees all of it
    assert {r.msno: r.n for r in table.read().collect()} == {str(i): 5 if i == 7 else 1 for i in range(100)}
    table.upsert(spark.createDataFrame([("new", 2), (None, 3)], "msno string, n bigint"))
    again = BucketedTable(spark, str(tmp_path), "msno string, n bigint", buckets=99)
    again.upsert(spark.createDataFrame([(None, 4)], "msno string, n bigint"))
    assert again.buckets == 8 and again.read().agg(F.sum("n")).first()[0] == 110 and again.read().count() == 102


def test_half_written_update_is_never_seen(spark, tmp_path, monkeypatch):
    table = BucketedTable(spark, str(tmp_path), "msno string, n bigint", buckets=4)
    table.replace(range(4), spark.createDataFrame([("a", 1), ("b", 1)], "msno string, n bigint"))
    monkeypatch.setattr("churnlens.streaming.buckets.publish_version", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        table.upsert(spark.createDataFrame([("a", 9), ("c", 9)], "msno string, n bigint"))
    assert sorted(map(tuple, table.read().collect())) == [("a", 1), ("b", 1)]


def test_live_scores_go_on_after_a_stop(spark, tmp_path):
    src, live = data_dir("sf0.01"), tmp_path / "live"
    live.mkdir()
    shutil.copyfile(f"{src}/members.parquet", live / "members.parquet")
    files = []
    for name in ["payment_transactions", "user_logs"]:
        spark.read.parquet(f"{src}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / name))
        (live / f"{name}.parquet").mkdir()
        parts = sorted(f for f in os.listdir(tmp_path / name) if f.startswith("part"))
        files += [(tmp_path / name / f, live / f"{name}.parquet" / f) for f in parts]
    runs, run_id = store_baseline_run(spark, feature_job(spark, src), str(tmp_path / "model"))

    def start():
        return LiveScores(spark, str(live), runs, run_id, str(tmp_path / "state"), str(tmp_path / "out"))

    shutil.copyfile(*files[0])
    first = start()
    query = first.start("100 milliseconds")
    query.processAllAvailable()
    shutil.copyfile(*files[3])  # taken in while the stream runs
    query.processAllAvailable()
    assert query.isActive and first.read().count() == spark.read.parquet(str(live / "members.parquet")).count()
    query.stop()
    for f in files[1:3] + files[4:]:
        shutil.copyfile(*f)
    later = start()
    query = later.start("100 milliseconds")
    query.processAllAvailable()
    query.stop()
    assert_same_frames(later.read(), subscriber_churn_scores(spark, src, runs, run_id))
