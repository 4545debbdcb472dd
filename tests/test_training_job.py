"""The training job end to end on a one-point grid, and the quality of the baseline model."""

from dataclasses import replace

import pytest
from frames import data_dir
from pyspark.sql import functions as F

from churnlens import FEATURE_COLUMNS
from churnlens.operators.boosting import  margin
from churnlens.operators.evaluation import roc_auc_by
from churnlens.plans import training


def test_baseline_model_quality_and_round_auc(spark):
    base = data_dir("sf0.1")
    preds = training.weighted_boosted_trees(spark, base)
    assert preds.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    n = preds.count()
    auc = roc_auc_by(preds, "probability", "label").first().auc
    if n >= 500:
        assert auc >= 0.70
    rounds = training.boosting_round_auc(spark, base).orderBy("trees").collect()
    assert [r.trees for r in rounds] == list(range(1, 21))
    assert rounds[-1].auc == pytest.approx(auc, abs=1e-12)


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up training rows whose label depends on two features."""
    values = [F.pmod(F.xxhash64("id", F.lit(c)), F.lit(50)).cast("double").alias(c) for c in FEATURE_COLUMNS]
    made_up = spark.range(600).select(F.col("id").cast("string").alias("msno"), *values)
    noisy = F.col("age_cleaned") + F.col("transaction_count") * F.col("is_male") / 25 + F.pmod(F.xxhash64("msno"), F.lit(20)) > 75
    training.work_dir(spark)
    return made_up.withColumn("label", noisy.cast("double")).withColumn("weight", F.lit(1.0) + F.col("label")).withColumn("fold", F.expr("int(msno % 3)")).checkpoint()


def test_binned_feature_auc_is_close_to_exact(spark):
    base = data_dir("sf0.01")
    exact = {r.feature: r for r in training.feature_auc(spark, base).collect()}
    binned = {r.feature: r for r in training.feature_auc_binned(spark, base).collect()}
    assert set(exact) == set(binned)
    for f, r in binned.items():
        assert (r.positives, r.negatives) == (exact[f].positives, exact[f].negatives)
        assert r.auc == pytest.approx(exact[f].auc, rel=0.004)
