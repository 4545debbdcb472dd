"""Stages of the corpus pipeline on rows that lack or share an id."""

import corpus_pipeline
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _docs(spark):
    # Made-up documents: two copies under one id, one without an id, an exact copy, and texts without words.
    text = " ".join(f"word{i}" for i in range(60))
    other = " ".join(f"other{i}" for i in range(60))
    rows = [(1, text), (2, text), (3, other), (3, other), (None, "no id " * 10), (4, ""), (5, None)]
    return spark.createDataFrame([(i, t, "en", None if i == 3 else "web", len(t or "")) for i, t in rows], SCHEMA)


def test_only_the_copy_goes(spark):
    kept = corpus_pipeline.drop_near_duplicates(spark, _docs(spark), "")
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([1, 3, 3, None, 4, 5], key=str)
    assert kept.columns == _docs(spark).columns


def test_mix_does_not_multiply_rows_that_share_an_id(spark):
    mixed = corpus_pipeline.mix(spark, _docs(spark), "").groupBy("doc_id").agg(F.count("*").alias("n"))
    counts = {r.doc_id: r.n for r in mixed.collect()}
    assert counts[3] % 2 == 0 and counts[3] <= 2 * 3
    assert all(n <= 3 for i, n in counts.items() if i != 3)


def test_private_data_of_rows_that_share_a_text(spark):
    docs = _docs(spark).withColumn("text", F.when(F.col("doc_id") == 3, "mail made.up@mail.example now").otherwise(F.col("text")))
    replaced = corpus_pipeline.replace_private(spark, docs, "").collect()
    assert len(replaced) == 7
    assert len({r.text for r in replaced if r.doc_id == 3}) == 1 and "made.up" not in str(replaced)
