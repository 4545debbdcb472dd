"""Invariants the reports must satisfy, checked on the odd tables (NULLs, copies, repeated keys)."""

from frames import data_dir

from churnlens.plans import features, reports, training


def test_stage_counts_do_not_lose_rows(spark):
    c = {r.stage: r.row_count for r in features.feature_stage_counts(spark, data_dir("odd")).collect()}
    assert c["labels"] == c["after_payments"] == c["after_usage"] <= c["after_members"]


def test_label_quality_adds_up(spark):
    q = reports.label_quality(spark, data_dir("odd")).first()
    assert q.positive_rows + q.negative_rows + q.null_labels == q.label_rows
    assert q.conflicting_ids <= q.repeated_ids <= q.distinct_ids <= q.label_rows


def test_incomplete_report_bounds(spark):
    rows = {r.feature: r for r in training.incomplete_feature_report(spark, data_dir("odd")).collect()}
    singles = [r.missing_rows for f, r in rows.items() if f != "any"]
    assert max(singles) <= rows["any"].missing_rows <= sum(singles)
    assert rows["is_male"].missing_rows == rows["is_female"].missing_rows == 0


def test_coverage_patterns_cover_every_labelled_id(spark):
    base = data_dir("odd")
    total = sum(r.subscribers for r in reports.source_coverage_patterns(spark, base).collect())
    assert total == spark.read.parquet(f"{base}/train.parquet").select("msno").distinct().count()


def test_feature_profile_is_ordered(spark):
    base = data_dir("sf0.01")
    n = training.feature_job(spark, base).count()
    for r in training.feature_profile(spark, base).collect():
        assert 0 <= r.non_null <= n
        if r.non_null:
            assert r.min_value <= r.mean_value <= r.max_value


def test_keyed_split_share_of_ids(spark):
    rows = training.keyed_split(spark, data_dir("sf0.1")).collect()
    parts = {}
    for r in rows:
        parts.setdefault(r.msno, set()).add(r.part)
    assert all(len(p) == 1 for p in parts.values())
    share = sum("test" in p for p in parts.values()) / len(parts)
    assert abs(share - 0.2) <= 4 * (0.16 / len(parts)) ** 0.5
