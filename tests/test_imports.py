"""CSV import under file names of the caller's choice."""

from churnlens.plans.features import build_features, run_feature_job
from churnlens.sources.imports import checked_csv, import_csv
from frames import assert_same_frames, data_dir


def test_rows_that_do_not_fit_are_set_aside(spark, tmp_path):
    # Made-up members: outer spaces, a quoted line break, a misfit and a row with too many fields.
    (tmp_path / "people").write_text('gender,bd,msno,city\n male ,30,a,1\n"fe""m\nale",,b,2\nmale,n/a,c,3\nmale,40,d,4,5\n')
    (tmp_path / "labels.csv").write_text("msno,is_churn\na,1\na,1\nb,\n")
    out = str(tmp_path / "out")
    report = import_csv(spark, {"members": str(tmp_path / "people"), "train": str(tmp_path / "labels.csv")}, out)
    assert {tuple(r) for r in report.collect()} == {("members", "people", 4, 2, 2), ("train", "labels.csv", 3, 3, 0)}
    members = {tuple(r) for r in spark.read.parquet(f"{out}/members.parquet").collect()}
    assert members == {("a", 1, 30, " male "), ("b", 2, None, 'fe"m\nale')}
    aside = {r.reason: r.raw for r in spark.read.parquet(f"{out}/quarantine.parquet").collect()}
    assert aside["bd is no int"] == "male,n/a,c,3"
    assert any("number of fields" in reason and "d,4,5" in raw for reason, raw in aside.items())


def test_files_without_quoted_line_breaks_are_read_by_many_tasks(spark, tmp_path):
    (tmp_path / "labels.csv").write_text("msno,is_churn\n" + "".join(f'"id ""{i}""",{i % 2}\n' for i in range(5000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    try:
        whole, split = (checked_csv(spark, str(tmp_path / "labels.csv"), "train", line_breaks) for line_breaks in (True, False))
        assert whole.rdd.getNumPartitions() == 1 and split.rdd.getNumPartitions() > 3
        assert_same_frames(split.drop("raw"), whole.drop("raw"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_feature_job_reads_sources_from_other_paths(spark, tmp_path):
    base = data_dir("sf0.001")
    names = {"train": "train.csv", "members": "members.csv", "payment_transactions": "transactions.csv", "user_logs": "user_logs"}
    for source, name in names.items():
        spark.read.parquet(f"{base}/{source}.parquet").write.csv(
            str(tmp_path / name), header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        )
    out = str(tmp_path / "features")
    run_feature_job(spark, str(tmp_path), out, "csv", {s: str(tmp_path / n) for s, n in names.items()})
    assert_same_frames(spark.read.parquet(out), build_features(spark, base))
