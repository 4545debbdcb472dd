"""Drift between stored runs: exact quantiles, and the same rows for every run."""

import math

import pytest
from frames import data_dir
from pyspark.sql import functions as F

from churnlens.operators.boosting import complete
from churnlens.operators.evaluation import quantiles_by
from churnlens.plans.drift import score_drift_by_run
from churnlens.plans.features import subscriber_features_all


@pytest.mark.parametrize("buckets", [1, 16])
def test_quantiles_match_a_plain_sort(spark, buckets):
    value = F.when(F.col("id") % 3 == 0, F.lit(0.5)).otherwise(F.pmod(F.xxhash64("id"), F.lit(97)) / 97)  # a third of the rows tie
    rows = spark.range(1000).select((F.col("id") % 7 % 3).alias("g"), value.alias("v")).unionByName(spark.sql("select 0L g, double('NaN') v"))
    got = {r.g: (r.p10, r.p50, r.p90) for r in quantiles_by(rows, "v", ["g"], [10, 50, 90], buckets).collect()}
    for g in range(3):
        values = sorted(r.v for r in rows.filter(F.col("g") == g).collect() if not math.isnan(r.v))
        assert got[g] == tuple(values[-(-len(values) * p // 100) - 1] for p in (10, 50, 90))


def test_runs_score_the_same_members(spark):
    base = data_dir("sf0.01")
    rows = score_drift_by_run(spark, base).orderBy("run_id").collect()
    assert [r.run_id for r in rows] == ["20161231", "20170228"]
    assert {r.scored_rows for r in rows} == {subscriber_features_all(spark, base).filter(complete()).count()}
    assert all(0 <= r.p10 <= r.p50 <= r.p90 <= 1 and 0 <= r.churn_share <= 1 for r in rows)
    assert rows[0].mean_probability != rows[1].mean_probability
