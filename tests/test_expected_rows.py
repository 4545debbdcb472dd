"""Reports and jobs on small hand-made tables with the rows they must give."""

import pytest

from churnlens.plans import reports, training
from churnlens.sources.tables import bind_columns

TRAIN = [("a", 1), ("a", 1), ("b", 0), ("c", 1), ("d", 0), ("e", None), ("f", 0)]
MEMBERS = [("a", 1, 25, "male"), ("b", 1, 31, "female"), ("b", 1, 31, "female"), ("c", 2, 0, None), ("x", 2, 29, "male")]
# msno, method, plan days, list price, paid, auto renew, date, expiry, cancelled
PAYMENTS = [
    ("a", 40, 30, 149, 149, 1, 20170101, 20170131, 0), ("a", 41, 30, 149, 149, 1, 20170201, 20170303, 0),
    ("a", 39, 30, 149, 0, 1, 20170201, 20170303, 0), ("b", 41, 30, 99, 99, 0, 20170115, 20170214, 1),
    ("c", 41, 30, 99, 99, 1, None, 20170214, 0), ("d", None, 30, 99, 99, 0, 20170115, 20170214, 0),
    ("x", 41, 30, 99, 99, 1, 20170115, 20170214, 0),
]
# msno, date, songs by share played (five columns), distinct songs, seconds
LOGS = [
    ("a", 20170101, 1, 0, 0, 0, 9, 10, 100.0), ("a", 20170102, 0, 0, 0, 0, 5, 5, 50.0),
    ("b", 20170101, 8, 1, 0, 0, 1, 10, 30.0), ("x", 20170101, 0, 0, 0, 0, 2, 2, 70.5),
]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    tables = {
        "train": (TRAIN, "msno string, is_churn int"),
        "members": (MEMBERS, "msno string, city int, bd int, gender string"),
        "payment_transactions": (
            PAYMENTS,
            "msno string, payment_method_id int, payment_plan_days int, plan_list_price int, actual_amount_paid int, "
            "is_auto_renew int, transaction_date int, membership_expire_date int, is_cancel int",
        ),
        "user_logs": (
            LOGS, "msno string, date int, num_25 int, num_50 int, num_75 int, num_985 int, num_100 int, num_unq int, total_secs double",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(
    "report,group,expected",
    [
        ("churn_rate_by_payment_method", "payment_method_id", {41: (3, 2), None: (3, 1)}),
        ("churn_rate_by_cancel_history", "history", {"never_cancelled": (4, 3), "cancelled": (1, 0), "no_payments": (1, 0)}),
        ("churn_rate_by_auto_renew", "renewal", {"always": (3, 3), "never": (2, 0), "no_payments": (1, 0)}),
        ("churn_rate_by_listening_days_band", "band", {"0-9": (3, 2), "none": (3, 1)}),
    ],
)
def test_churn_rates(spark, base, report, group, expected):
    rows = getattr(reports, report)(spark, base).collect()
    assert {r[group]: (r["rows"], r.churners) for r in rows} == expected
    assert all(r.churn_rate == pytest.approx(r.churners / r["rows"]) for r in rows)


def test_label_jobs_scan_neither_payments_nor_logs(spark, base):
    for job in (training.class_balance, training.keyed_split, training.random_split, training.keyed_folds):
        files = " ".join(job(spark, base).inputFiles())
        plan = job(spark, base)._jdf.queryExecution().optimizedPlan().toString()
        assert "total_secs" not in plan and "transaction_date" not in plan and "actual_amount_paid" not in plan, job
        assert "train" in files


def test_class_balance_of_joined_rows(spark, base):
    row = training.class_balance(spark, base).first().asDict()
    assert 3 in row.values() and 4 in row.values()  # three churners, four stayers as b has two member records


def test_value_too_wide_for_its_column_is_an_error(spark):
    rows = [("a", 20170101, 0, 0, 0, 0, 3_000_000_000, 1, 1.0)]
    wide = spark.createDataFrame(
        rows, "msno string, date int, num_25 int, num_50 int, num_75 int, num_985 int, num_100 bigint, num_unq int, total_secs double"
    )
    with pytest.raises(Exception, match="user_logs.num_100 does not fit int: 3000000000"):
        bind_columns(wide, "user_logs").collect()
