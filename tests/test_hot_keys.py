"""A subscriber whose member record is copied many times gives the same results as a plain join."""

import os

from frames import assert_same_frames
from pyspark.sql import functions as F

from churnlens.operators.joins import attach, attach_collapsed
from churnlens.plans.reports import churn_rate_by_city


def _tables(spark):
    train = spark.createDataFrame(
        [("hot", 1), ("hot", 0), ("a", 0), ("b", 1), ("c", None)], "msno string, is_churn int"
    )
    # Made-up member records: 500 identical copies of one record, a conflicting copy, and a few others.
    members = spark.createDataFrame(
        [("hot", 3, 30, "male")] * 500 + [("hot", 4, 31, "female"), ("a", 3, 20, None), ("z", 1, 40, "male")],
        "msno string, city int, bd int, gender string",
    )
    return train, members


def test_collapsed_attach_equals_plain_attach(spark):
    train, members = _tables(spark)
    assert_same_frames(attach_collapsed(train, members), attach(train, members))
    assert attach_collapsed(train, members).filter(F.col("msno") == "hot").count() == 2 * 501


def test_churn_rate_with_copied_members(spark, tmp_path):
    train, members = _tables(spark)
    base = str(tmp_path)
    train.write.parquet(os.path.join(base, "train.parquet"))
    members.write.parquet(os.path.join(base, "members.parquet"))
    got = {r.city: (r.rows, r.churners) for r in churn_rate_by_city(spark, base).collect()}
    naive = train.filter("is_churn IS NOT NULL").join(members, "msno", "left").groupBy("city").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_churn") == 1).alias("churners")
    )
    assert got == {r.city: (r.rows, r.churners) for r in naive.collect()}
    assert got[3] == (1000 + 1, 500)
