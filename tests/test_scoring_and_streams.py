"""Scoring keeps every row; streams give the batch result and resume without repeats."""

import glob
import os
import shutil
import subprocess
import sys

import pandas as pd
import pytest
from frames import assert_same_frames, data_dir
from pyspark.sql import functions as F
from churnlens.plans.features import build_features
from churnlens.sources.tables import read_source
from churnlens.streaming import requests as stream_requests
from churnlens.streaming import totals as stream_totals
from churnlens.streaming.common import latest_version


def _split_table(spark, src, dest, name, parts):
    """Copy a table into ``parts`` files under ``dest/<name>.parquet/``."""
    df = spark.read.parquet(f"{src}/{name}.parquet").withColumn("_k", F.monotonically_increasing_id() % parts)
    folder = f"{dest}/{name}.parquet"
    for k in range(parts):
        df.filter(F.col("_k") == k).drop("_k").coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_totals_stream_resumes_without_repeats(spark, tmp_path):
    src = data_dir("sf0.01")
    staged = tmp_path / "staged"
    folder = _split_table(spark, src, str(staged), "payment_transactions", 4)
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    live = tmp_path / "live"
    (live / "payment_transactions.parquet").mkdir(parents=True)
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    for f in files[:2]:
        shutil.copy(os.path.join(folder, f), live / "payment_transactions.parquet" / f)
    stream_totals.payment_totals_stream(spark, str(live), ck, out, max_files_per_trigger=1)
    for f in files[2:]:
        shutil.copy(os.path.join(folder, f), live / "payment_transactions.parquet" / f)
    got = stream_totals.payment_totals_stream(spark, str(live), ck, out, max_files_per_trigger=1)
    from churnlens.operators.aggregates import transaction_features

    assert_same_frames(got, transaction_features(read_source(spark, src, "payment_transactions")))


def test_hourly_status_stream_equals_batch(spark, tmp_path):
    from churnlens.plans.serving import request_status_by_hour_of

    base = data_dir("sf0.01")
    streamed = stream_requests.request_status_by_hour_stream(spark, base, str(tmp_path / "ck"), str(tmp_path / "out"))
    batch = request_status_by_hour_of(read_source(spark, base, "score_requests"))
    assert sorted(map(tuple, streamed.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)


def test_feature_table_stream_resumes_and_equals_batch(spark, tmp_path):
    src = data_dir("odd")
    live = tmp_path / "live"
    live.mkdir()
    for name in ["train", "members"]:
        shutil.copy(f"{src}/{name}.parquet", live / f"{name}.parquet")
    staged = str(tmp_path / "staged")
    folders = {n: _split_table(spark, src, staged, n, 3) for n in ["payment_transactions", "user_logs"]}
    files = {n: sorted(f for f in os.listdir(d) if f.endswith(".parquet")) for n, d in folders.items()}
    for n in folders:
        (live / f"{n}.parquet").mkdir()
        shutil.copy(os.path.join(folders[n], files[n][0]), live / f"{n}.parquet" / files[n][0])
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    stream_totals.feature_table_stream(spark, str(live), ck, out)
    for n in folders:
        for f in files[n][1:]:
            shutil.copy(os.path.join(folders[n], f), live / f"{n}.parquet" / f)
    got = stream_totals.feature_table_stream(spark, str(live), ck, out)
    assert_same_frames(got, build_features(spark, src))


def test_published_versions_are_pruned(spark, tmp_path):
    src = data_dir("sf0.01")
    folder = _split_table(spark, src, str(tmp_path / "live"), "user_logs", 4)
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    got = stream_totals.usage_totals_stream(spark, str(tmp_path / "live"), ck, out, max_files_per_trigger=1)
    assert len(os.listdir(folder)) >= 4
    assert sorted(os.listdir(f"{out}/manifests")) == ["version=1", "version=2", "version=3"]
    current = latest_version(spark, f"{out}/manifests").count()
    assert current <= len(glob.glob(f"{out}/data/*/bucket=*")) <= 3 * current
    from churnlens.operators.aggregates import usage_features

    assert_same_frames(got, usage_features(read_source(spark, src, "user_logs")))


SESSION = """
import sys
from pyspark.sql import SparkSession
from churnlens.plans.features import build_features
from churnlens.streaming.totals import feature_table_stream
from frames import assert_same_frames
live, kept = sys.argv[1:]
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
spark = spark.config("spark.checkpoint.dir", kept).getOrCreate()
assert_same_frames(feature_table_stream(spark, live), build_features(spark, live))
"""


def test_fresh_checkpoint_over_old_output_gives_the_new_table(spark, tmp_path):
    out = str(tmp_path / "out")
    stream_totals.usage_totals_stream(spark, data_dir("sf0.001"), str(tmp_path / "a"), out)
    stream_totals.usage_totals_stream(spark, data_dir("sf0.001"), str(tmp_path / "b"), out)
    got = stream_totals.usage_totals_stream(spark, data_dir("odd"), str(tmp_path / "c"), out)
    from churnlens.operators.aggregates import usage_features

    assert_same_frames(got, usage_features(read_source(spark, data_dir("odd"), "user_logs")))
