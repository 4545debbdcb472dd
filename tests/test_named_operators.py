"""Small operators: indicators, stage counts, splits and a single AUC."""

import pytest
from pyspark.sql import functions as F

from churnlens.functions.cleaning import age_cleaned, gender_cleaned, with_indicators
from churnlens.operators.aggregates import row_counts
from churnlens.operators.evaluation import roc_auc
from churnlens.operators.sampling import split


def test_cleaning_and_indicators(spark):
    # Made-up gender spellings, padded and differently cased on purpose.
    df = spark.createDataFrame(
        [("male", 5), ("female", 100), ("Male", 4), ("male ", 101), (None, None), ("ｍａｌｅ", 1990)],
        "gender string, bd int",
    )
    out = with_indicators(df.select(gender_cleaned().alias("g"), age_cleaned().alias("age")), "g", ["male", "female"])
    rows = [tuple(r) for r in out.collect()]
    assert rows == [
        ("male", 5, 1, 0), ("female", 100, 0, 1), (None, None, 0, 0),
        (None, None, 0, 0), (None, None, 0, 0), (None, None, 0, 0),
    ]


def test_row_counts(spark):
    a = spark.range(5)
    got = {r.stage: r.row_count for r in row_counts({"a": a, "b": a.filter("id > 2"), "c": a.limit(0)}).collect()}
    assert got == {"a": 5, "b": 2, "c": 0}


def test_split_keyed_and_random(spark):
    df = spark.range(3000).select(F.concat(F.lit("u"), F.col("id").cast("string")).alias("msno"))
    train, test = split(df, key="msno")
    assert train.count() + test.count() == 3000
    assert not {r.msno for r in train.collect()} & {r.msno for r in test.collect()}
    rtrain, rtest = split(df, seed=7)
    assert rtrain.count() + rtest.count() == 3000
    assert 0.15 < rtest.count() / 3000 < 0.25


def test_single_auc(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 1), (0.35, 0), (0.8, 1)], "s double, y int")
    assert roc_auc(df, "s", "y") == pytest.approx(1.0)
    assert roc_auc(df.withColumn("s", -F.col("s")), "s", "y") == pytest.approx(0.0)
    assert roc_auc(df, "s", "y", exact=False) == pytest.approx(1.0)
    assert roc_auc(df.filter("y = 1"), "s", "y") is None
