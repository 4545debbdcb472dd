"""Corpus jobs over a folder of tables; each takes the session and the folder."""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.mixing import cycled_weights, mix_sources
from churnlens.llm.phrases import collocations
from churnlens.llm.pieces import decode_pieces, encode_pieces
from churnlens.llm.privacy import replace_personal_data
from churnlens.llm.quality import line_quality
from churnlens.llm.repeats import remove_repeats
from churnlens.llm.rules import score_quality, train_quality
from churnlens.llm.sharding import shard_by_size
from churnlens.llm.shingles import near_duplicates
from churnlens.llm.storage import stored
from churnlens.llm.toxicity import score_toxicity, train_toxicity
from churnlens.llm.vectorcodes import compress_vectors
from churnlens.llm.vectors import near_vectors

#: Session setting with the secret key of surrogates; they stay the same as long as it does.
SURROGATE_KEY = "spark.churnlens.surrogateKey"


def _documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


def surrogate_key(spark: SparkSession) -> str:
    """The key that the session sets; without one, a random key that holds for this session."""
    if not spark.conf.get(SURROGATE_KEY, None):
        spark.conf.set(SURROGATE_KEY, secrets.token_hex(16))
    return spark.conf.get(SURROGATE_KEY)


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def held_out(doc_id: str) -> Column:
    """A third of all ids, kept from training to measure a classifier on."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix of sources by weight takes."""
    docs = _documents(spark, base)
    mix = mix_sources(docs, cycled_weights(docs.select("source").distinct()))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def private_surrogates(spark: SparkSession, base: str) -> DataFrame:
    """All documents with personal data replaced by consistent surrogates."""
    return replace_personal_data(_documents(spark, base).select("doc_id", "text"), surrogate_key(spark))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document by a model that has not seen the held-out ones."""
    docs, labels = _documents(spark, base).select("doc_id", "text"), spark.read.parquet(f"{base}/labels.parquet")
    model = train_toxicity(docs, labels.filter(~held_out("doc_id")))
    return score_toxicity(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def vector_links(spark: SparkSession, base: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.9."""
    return near_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))


def duplicate_classes(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(_documents(spark, base))


def line_quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Word and line counts of every document, and whether it is kept."""
    return line_quality(_documents(spark, base)).drop("text")


def piece_segmentation(spark: SparkSession, base: str) -> DataFrame:
    """Varied pieces of every document, with the digest of the text that they decode to."""
    encoded = encode_pieces(_documents(spark, base), piece_model())
    return decode_pieces(encoded, piece_model()).withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")


def repeat_removal(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without byte strings found elsewhere."""
    left = remove_repeats(_documents(spark, base))
    return left.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def size_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    shards = shard_by_size(_documents(spark, base), 40)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def phrase_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(_documents(spark, base))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document by rules that have not seen the held-out fifth of them."""
    docs, labels = _documents(spark, base).select("doc_id", "text"), spark.read.parquet(f"{base}/labels.parquet")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_quality(docs, labels.filter(~unseen))
    return score_quality(docs, model).select("doc_id", unseen.alias("held_out"), "score", "predicted")


def vector_codes(spark: SparkSession, base: str) -> DataFrame:
    """An eight-byte code of every embedding, with its error and that of its label."""
    codes, books = compress_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))
    codes = stored(codes)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
