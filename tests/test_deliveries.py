"""The feature table kept from deliveries equals one built from all rows, and reads new files only."""

import pytest
from frames import assert_same_frames, data_dir
from pyspark.sql import functions as F

from churnlens.plans.features import feature_table
from churnlens.sources.tables import read_sources
from churnlens.streaming.deliveries import DeliveredFeatures, Intake


def test_deliveries_equal_a_full_build(spark, tmp_path):
    s = read_sources(spark, data_dir("sf0.01"))
    payments, logs = s["payment_transactions"], s["user_logs"]
    parts = {
        "first": (payments.filter("transaction_date < 20170101"), logs.filter("date < 20170101")),
        "nothing yet": (payments.limit(0), logs.limit(0)),
        "rest": (payments.filter("transaction_date >= 20170101 or transaction_date is null"), logs.filter("date >= 20170101 or date is null")),
    }
    seen_payments, seen_logs = payments.limit(0), logs.limit(0)
    for name, (p, u) in parts.items():
        p.repartition(2).write.parquet(f"{tmp_path}/{name}/p")
        u.write.parquet(f"{tmp_path}/{name}/u")
        store = DeliveredFeatures(spark, f"{tmp_path}/store", buckets=4)  # each time as a new session would
        taken = store.take_in(s["train"], s["members"], f"{tmp_path}/{name}/p", f"{tmp_path}/{name}/u")
        assert (taken.payment_rows, taken.log_rows) == (p.count(), u.count())
        ids = p.select("msno").union(u.select("msno"))
        assert taken.changed_subscribers == s["train"].select("msno").distinct().join(ids, "msno", "left_semi").count()
        seen_payments, seen_logs = seen_payments.union(p), seen_logs.union(u)
        assert_same_frames(store.read(), feature_table(s["train"], s["members"], seen_payments, seen_logs), abs_=1e-6)
    again = store.take_in(s["train"], s["members"], f"{tmp_path}/first/p", f"{tmp_path}/first/u")
    assert again == Intake()
    assert_same_frames(store.read(), feature_table(s["train"], s["members"], payments, logs), abs_=1e-6)


def small(spark, tmp_path):
    """Made-up subscribers a to h with one payment each."""
    ids = spark.createDataFrame([(c,) for c in "abcdefgh"], "msno string")
    s = read_sources(spark, data_dir("sf0.001"))
    blank = lambda name: s[name].limit(0)
    train = ids.withColumn("is_churn", F.lit(0))
    pay = lambda df: blank("payment_transactions").unionByName(df.withColumns({"transaction_date": F.lit(20170105), "actual_amount_paid": F.lit(7)}), allowMissingColumns=True)
    pay(ids).write.parquet(f"{tmp_path}/1")
    pay(ids.filter("msno = 'c'")).write.parquet(f"{tmp_path}/2")
    blank("user_logs").write.parquet(f"{tmp_path}/none")
    return train, blank("members")


def folders(store):
    return {r.bucket: r.location for r in store._manifest() if r.part == "features"}


def test_one_subscriber_rewrites_one_bucket_and_old_files_are_not_read(spark, tmp_path):
    train, members = small(spark, tmp_path)
    store = DeliveredFeatures(spark, f"{tmp_path}/store", buckets=8)
    store.take_in(train, members, f"{tmp_path}/1", f"{tmp_path}/none")
    before, reader = folders(store), store.read()
    (tmp_path / "1").rename(tmp_path / "gone")
    assert store.take_in(train, members, f"{tmp_path}/2", f"{tmp_path}/none") == Intake(1, 0, 1)
    after = folders(store)
    assert sum(after[b] != before[b] for b in before) == 1 and after.keys() == before.keys()
    assert {r.msno: r.total_amount_paid for r in store.read().collect()} == {c: 14 if c == "c" else 7 for c in "abcdefgh"}
    assert reader.agg(F.sum("total_amount_paid")).first()[0] == 56  # a reader of the version before still sees all of it


def test_refresh_cut_off_changes_nothing_and_can_be_repeated(spark, tmp_path, monkeypatch):
    train, members = small(spark, tmp_path)
    store = DeliveredFeatures(spark, f"{tmp_path}/store", buckets=2)
    store.take_in(train, members, f"{tmp_path}/1", f"{tmp_path}/none")
    with monkeypatch.context() as m:
        m.setattr("churnlens.streaming.deliveries.publish_version", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.take_in(train, members, f"{tmp_path}/2", f"{tmp_path}/none")
    assert store.read().agg(F.sum("transaction_count")).first()[0] == 8
    store.take_in(train, members, f"{tmp_path}/2", f"{tmp_path}/none")
    assert store.read().agg(F.sum("transaction_count")).first()[0] == 9


def test_rebuild_follows_changed_labels(spark, tmp_path):
    train, members = small(spark, tmp_path)
    store = DeliveredFeatures(spark, f"{tmp_path}/store", buckets=2)
    store.take_in(train, members, f"{tmp_path}/1", f"{tmp_path}/none")
    store.take_in(train.filter("msno < 'c'"), members, f"{tmp_path}/1", f"{tmp_path}/none", rebuild=True)
    assert sorted(r.msno for r in store.read().collect()) == ["a", "b"]
