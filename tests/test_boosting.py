"""Weighted boosted trees: class weights and the two-round closed form."""

import math

import pytest
from pyspark.sql import functions as F

from churnlens.operators.boosting import BoostParams, boosted_trees, class_counts, make_pipeline, margin, training_rows


def test_class_counts_and_missing_positives(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,), (None,)], "is_churn int")
    row = class_counts(df).first()
    assert (row.negatives, row.positives, row.null_labels, row.scale_pos_weight) == (3, 1, 1, 3.0)
    with pytest.raises(Exception, match="no positive rows"):
        class_counts(df.filter("is_churn = 0")).collect()


def test_two_round_model_matches_closed_form(spark):
    # Made-up labelled rows in three gender groups.
    rows = []
    for (m, f), (pos, neg) in {(0, 0): (3, 17), (1, 0): (6, 14), (0, 1): (2, 8)}.items():
        rows += [(m, f, 1)] * pos + [(m, f, 0)] * neg
    df = spark.createDataFrame(rows, "is_male int, is_female int, is_churn int")
    r = 39 / 11
    cols = ["is_male", "is_female"]
    model = make_pipeline(boosted_trees(BoostParams(2, 2, 0.1, 1.0)), cols).fit(training_rows(df, r, cols=cols))
    got = {(x.is_male, x.is_female): x.m for x in model.transform(df.select(*cols).distinct()).select(*cols, margin().alias("m")).collect()}
    for (m, f), (pos, neg) in {(0, 0): (3, 17), (1, 0): (6, 14), (0, 1): (2, 8)}.items():
        pts = [(1, r)] * pos + [(-1, 1.0)] * neg
        sw = sum(w for _, w in pts)
        f1 = sum(w * y for y, w in pts) / sw
        f2 = f1 + 0.1 * sum(w * 4 * y / (1 + math.exp(2 * y * f1)) for y, w in pts) / sw
        assert got[(m, f)] == pytest.approx(f2, abs=1e-12)


def test_training_rows_drop_incomplete_and_weigh_positives(spark):
    from churnlens import FEATURE_COLUMNS

    base = {c: 1.0 for c in FEATURE_COLUMNS}
    rows = [dict(base, msno="a", is_churn=1), dict(base, msno="b", is_churn=0), dict(base, msno="c", is_churn=None),
            dict(base, msno="d", is_churn=0, age_cleaned=None)]
    schema = "msno string, is_churn int, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS)
    df = spark.createDataFrame([tuple(r[k] for k in ["msno", "is_churn", *FEATURE_COLUMNS]) for r in rows], schema)
    df = df.withColumn("total_secs_played", F.when(F.col("msno") == "b", F.lit(float("nan"))).otherwise(F.col("total_secs_played")))
    got = {r.msno: r.weight for r in training_rows(df, 5.0).collect()}
    assert got == {"a": 5.0}
