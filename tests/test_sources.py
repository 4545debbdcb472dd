"""Raw sources bind columns by name, from Parquet and from CSV."""

import pytest

from churnlens.plans.reports import raw_schema_report
from churnlens.sources.tables import read_csv, read_source


def test_csv_binds_by_name_not_position(spark, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    # Columns in another order than declared, plus an extra one.
    (folder / "members.csv").write_text("gender,extra,bd,msno,city\nmale,x,30,u1,4\n,y,,u2,\n")
    df = read_source(spark, str(folder), "members", fmt="csv")
    assert df.columns == ["msno", "city", "bd", "gender"]
    assert dict(df.dtypes) == {"msno": "string", "city": "int", "bd": "int", "gender": "string"}
    assert sorted(map(tuple, df.collect()), key=repr) == sorted([("u1", 4, 30, "male"), ("u2", None, None, None)], key=repr)


def test_missing_column_is_an_error(spark, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    (folder / "train.csv").write_text("msno\nu1\n")
    with pytest.raises(ValueError, match="is_churn"):
        read_source(spark, str(folder), "train", fmt="csv")


def test_schema_report_flags_absent_and_mistyped_columns(spark, tmp_path):
    base = tmp_path / "raw"
    spark.createDataFrame([("u1", "1")], "msno string, is_churn string").write.parquet(str(base / "train.parquet"))
    spark.createDataFrame([("u1", 1, 30)], "msno string, city int, bd int").write.parquet(str(base / "members.parquet"))
    from frames import data_dir

    for name in ["payment_transactions", "user_logs"]:
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(str(base / f"{name}.parquet"))
    rows = {(r.source, r.column_name): r for r in raw_schema_report(spark, str(base)).collect()}
    assert rows[("train", "is_churn")].found and not rows[("train", "is_churn")].type_ok
    assert rows[("train", "is_churn")].found_type == "string"
    assert not rows[("members", "gender")].found and rows[("members", "gender")].found_type is None
    assert rows[("user_logs", "total_secs")].type_ok
    assert len(rows) == 24


def test_read_csv_without_a_source_reads_text(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text("msno,is_churn\nu1,1\nu2,\n")
    raw = read_csv(spark, str(path))
    assert dict(raw.dtypes) == {"msno": "string", "is_churn": "string"}
    bound = read_csv(spark, str(path), "train")
    assert sorted(map(tuple, bound.collect()), key=repr) == sorted([("u1", 1), ("u2", None)], key=repr)
