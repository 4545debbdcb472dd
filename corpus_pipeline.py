"""From raw documents to model input: each stage works on what the one before it kept."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.mixing import mix_sources
from churnlens.llm.pieces import encode_pieces
from churnlens.llm.privacy import replace_personal_data
from churnlens.llm.queries import piece_model, surrogate_key
from churnlens.llm.shingles import near_duplicates
from churnlens.llm.toxicity import score_toxicity, train_toxicity
from churnlens.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of all labels does not call toxic.

    Null and empty texts stay, and repeated rows stay or go together.
    """
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rows = score_toxicity(docs.select(F.struct(*docs.columns).alias("row"), "text"), model)
    return rows.filter("predicted = 0").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Rows without an id stay, and rows that share one stay or go together.
    """
    return docs.join(near_duplicates(docs).filter("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def replace_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data.

    Null and empty texts stay as they are, and repeated rows stay repeated.
    """
    replaced = replace_personal_data(docs, surrogate_key(spark), count=None)
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str, weights: DataFrame | None = None) -> DataFrame:
    """Each document as often as the mix of its source takes it; rows that share an id and source are taken alike.

    Without ``weights`` all sources weigh the same, so a new one does not shift the others.
    """
    weights = docs.select("source").distinct().withColumn("weight", F.lit(1.0)) if weights is None else weights
    copies = mix_sources(docs, weights).groupBy(F.col("doc_id").alias("mixed_id"), F.col("source").alias("mixed_source")).agg(F.max("copies").alias("mixed_copies"))
    same = F.col("doc_id").eqNullSafe(F.col("mixed_id")) & F.col("source").eqNullSafe(F.col("mixed_source"))
    taken = docs.join(copies.filter("mixed_copies > 0"), same)
    return taken.withColumn("mixed_copy", F.explode(F.sequence(F.lit(1), F.col("mixed_copies")))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of each document."""
    return encode_pieces(docs, piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_private),
    ("source mix", mix),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
