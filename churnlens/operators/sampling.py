"""Train/test splits and cross-validation folds.

The keyed forms hash the subscriber id, so a subscriber's rows always land
together and the assignment does not depend on row order, partitioning or
the number of executors.  ``h(s)`` is the integer value of the first eight
hex digits of the MD5 digest of ``s``, so ``0 <= h(s) < 2**32``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Salts of the keyed split and folds; the seed 42 is part of each salt.
SPLIT_SALT = "split:42:"
FOLD_SALT = "fold:42:"
TEST_FRACTION = 0.2
HASH_RANGE = 2**32


def md5_bucket(salt: str, key: str | Column = "msno") -> Column:
    """``h(salt || key)``: the first 32 bits of the MD5 digest as a non-negative integer."""
    k = F.col(key) if isinstance(key, str) else key
    return F.conv(F.substring(F.md5(F.concat(F.lit(salt), k)), 1, 8), 16, 10).cast("bigint")


def keyed_part(key: str | Column = "msno", salt: str = SPLIT_SALT, test_fraction: float = TEST_FRACTION) -> Column:
    """'test' when ``h(salt || key) / 2**32 >= 1 - test_fraction``, else 'train'."""
    u = md5_bucket(salt, key) / F.lit(float(HASH_RANGE))
    return F.when(u >= F.lit(1.0 - test_fraction), F.lit("test")).otherwise(F.lit("train"))


def keyed_fold(k: int, key: str | Column = "msno", salt: str = FOLD_SALT) -> Column:
    """``h(salt || key) mod k``: a fold in ``0..k-1`` shared by all rows of a key."""
    return F.pmod(md5_bucket(salt, key), F.lit(k)).cast("int")


def random_part(seed: int = 42, test_fraction: float = TEST_FRACTION) -> Column:
    """'test' with probability ``test_fraction``, independently per row.

    Like ``DataFrame.randomSplit``, the draw depends on partitioning; use
    ``keyed_part`` where the split must be reproducible.
    """
    return F.when(F.rand(seed) < F.lit(test_fraction), F.lit("test")).otherwise(F.lit("train"))


def with_keyed_folds(df: DataFrame, k: int, key: str = "msno") -> DataFrame:
    """``df`` with a ``fold`` column from the keyed folds."""
    return df.withColumn("fold", keyed_fold(k, key))


def split(df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = 42, key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(train, test) parts of ``df``: keyed by ``key`` when given, else random with ``seed``.

    The keyed split keeps a key's rows together and does not depend on
    partitioning; the random one draws each row independently.
    """
    part = keyed_part(key, test_fraction=test_fraction) if key else random_part(seed, test_fraction)
    marked = df.withColumn("_part", part)
    return (
        marked.filter(F.col("_part") == "train").drop("_part"),
        marked.filter(F.col("_part") == "test").drop("_part"),
    )
