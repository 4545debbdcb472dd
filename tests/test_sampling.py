"""Keyed splits and folds are reproducible and independent of partitioning."""

import hashlib

from pyspark.sql import functions as F

from churnlens.operators.sampling import keyed_fold, keyed_part, md5_bucket, random_part


def h(s: str) -> int:
    return int(hashlib.md5(s.encode("utf-8")).hexdigest()[:8], 16)


def test_bucket_matches_python_md5(spark):
    ids = ["a", "b", "Zz9+/=", "  padded ", "ü"]
    df = spark.createDataFrame([(i,) for i in ids], "msno string")
    got = {r.msno: r.b for r in df.select("msno", md5_bucket("split:42:").alias("b")).collect()}
    assert got == {i: h("split:42:" + i) for i in ids}


def test_parts_and_folds_do_not_depend_on_partitioning(spark):
    df = spark.range(2000).select(F.concat(F.lit("id"), F.col("id").cast("string")).alias("msno"))
    a = df.select("msno", keyed_part().alias("p"), keyed_fold(4).alias("f"))
    b = df.repartition(7).select("msno", keyed_part().alias("p"), keyed_fold(4).alias("f"))
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.filter(F.col("p") == "test").count() / 2000
    assert 0.15 < share < 0.25
    assert {r.f for r in a.select("f").distinct().collect()} == {0, 1, 2, 3}
    expected = {f"id{i}": ("test" if h(f"split:42:id{i}") / 2**32 >= 0.8 else "train") for i in range(2000)}
    assert {r.msno: r.p for r in a.collect()} == expected


def test_random_part_share(spark):
    n = 20000
    df = spark.range(n).select(random_part(42).alias("p"))
    share = df.filter(F.col("p") == "test").count() / n
    assert abs(share - 0.2) <= 4 * (0.16 / n) ** 0.5


def test_random_split_query_share_per_class(spark):
    from frames import data_dir

    from churnlens.plans.training import random_split

    rows = random_split(spark, data_dir("sf0.1")).collect()
    for label in (0, 1, None):
        part = [r.part for r in rows if r.is_churn == label]
        if len(part) < 50:
            continue
        share = part.count("test") / len(part)
        assert abs(share - 0.2) <= 4 * (0.16 / len(part)) ** 0.5
    assert {r.part for r in rows} == {"train", "test"}
