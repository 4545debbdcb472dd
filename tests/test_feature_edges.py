"""Edge rows of the feature job, built by the test."""

from pyspark.sql import functions as F

from churnlens.plans.features import TABLE_COLUMNS, feature_table, run_feature_job
from churnlens.sources.tables import read_source


def _edge_tables(spark):
    train = spark.createDataFrame(
        [("a", 0), ("b", 1), ("c", 0), ("d", 1), ("e", 0), ("f", 0)], "msno string, is_churn int"
    )
    members = spark.createDataFrame(
        [("a", 1, 5, "male"), ("b", 1, 100, "female"), ("c", 1, 4, "Male"), ("d", 1, 101, None),
         ("f", 1, 30, "male"), ("f", 1, 31, "female"), ("z", 1, 30, "male")],
        "msno string, city int, bd int, gender string",
    )
    payments = spark.createDataFrame(
        [("a", 20170101, 30, 149), ("a", None, 30, 149), ("b", 20170105, None, None),
         ("c", 20170110, 7, 0), ("c", 20170110, 7, 0), ("z", 20170101, 30, 99)],
        "msno string, transaction_date int, payment_plan_days int, actual_amount_paid int",
    )
    logs = spark.createDataFrame(
        [("a", 20170101, 1, 10, 8, 100.5), ("a", 20170101, 2, 20, 9, 200.25), ("b", 20170102, 0, 0, 1, -5.0)],
        "msno string, date int, num_985 int, num_100 int, num_unq int, total_secs double",
    )
    return train, members, payments, logs


EXPECTED = {
    # a NULL date is summed but not counted; a repeated day counts twice; age 5 is kept
    ("a", 0, 1, 60, 298, 30, 3, 300.75, 17, 2, 5, 1, 0),
    # a sum of NULLs is NULL; negative seconds are kept; age 100 is kept
    ("b", 1, 1, None, None, 0, 0, -5.0, 1, 1, 100, 0, 1),
    # duplicate payments count; age 4 is cleared; 'Male' is unknown
    ("c", 0, 2, 14, 0, None, None, None, None, None, None, 0, 0),
    # no facts: counts are NULL, not 0; age 101 is cleared
    ("d", 1, None, None, None, None, None, None, None, None, None, 0, 0),
    # a missing member still gets indicators
    ("e", 0, None, None, None, None, None, None, None, None, None, 0, 0),
    # a repeated member key gives two rows
    ("f", 0, None, None, None, None, None, None, None, None, 30, 1, 0),
    ("f", 0, None, None, None, None, None, None, None, None, 31, 0, 1),
}


def test_edge_rows(spark):
    out = feature_table(*_edge_tables(spark))
    assert out.columns == TABLE_COLUMNS
    assert {tuple(r) for r in out.collect()} == EXPECTED
    assert out.count() == 7


def test_result_survives_repartitioning(spark):
    train, members, payments, logs = _edge_tables(spark)
    a = feature_table(train, members, payments, logs)
    b = feature_table(train.repartition(3), members.repartition(5), payments.repartition(2), logs.repartition(4))
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_feature_plan_has_no_python(spark):
    plan = feature_table(*_edge_tables(spark))._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_feature_job_writes_and_counts(spark, tmp_path):
    from frames import data_dir

    base = data_dir("sf0.01")
    counts = run_feature_job(spark, base, str(tmp_path / "features"))
    stored = spark.read.parquet(str(tmp_path / "features"))
    n = stored.count()
    assert counts["after_members"] == n
    assert stored.filter(F.col("is_male").isNull() | F.col("is_female").isNull()).count() == 0
    assert counts["labels"] == counts["after_payments"] == counts["after_usage"] <= counts["after_members"]
    pay = read_source(spark, base, "payment_transactions")
    assert counts["payment_totals"] == pay.select("msno").distinct().count()
    # A second run replaces the output instead of adding to it.
    run_feature_job(spark, base, str(tmp_path / "features"))
    assert spark.read.parquet(str(tmp_path / "features")).count() == n
