"""Blocking of listed URLs, with rules for whole hosts and sections."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.storage import stored
from churnlens.llm.textbytes import mix


class Rule(NamedTuple):
    """Allow or block a host with its subdomains, where the path starts as given."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Host of a URL, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL up to its query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(host: Column, path: Column) -> Column:
    """One spelling per page: no scheme, query, fragment, ``www.``, ``m.``, ``.html`` or last slash."""
    return F.concat(F.regexp_replace(host, r"^(www|m)\.", ""), F.regexp_replace(path, r"(\.html|/+)$", ""))


class BlockedBloom:
    """Blocked Bloom filter: the bits of a key all lie in one 64-bit word.

    Its size is fixed by ``word_bits`` (2 ** word_bits words), whatever the
    number of keys, so that it can be sent to every executor.  More keys raise
    the share of false hits, never of misses.
    """

    def __init__(self, word_bits: int = 17, bits_per_key: int = 5):
        self.word_bits, self.bits_per_key = word_bits, bits_per_key
        self.words = np.zeros(1 << word_bits, np.uint64)

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word and bit mask of each 64-bit key."""
        keys = mix(keys.view(np.uint64))
        masks, rest = np.zeros(len(keys), np.uint64), mix(keys + np.uint64(1))
        for i in range(self.bits_per_key):
            masks |= np.uint64(1) << (rest >> np.uint64(6 * i) & np.uint64(63))
        return (keys >> np.uint64(64 - self.word_bits)).astype(np.int64), masks

    def fill(self, keys: DataFrame) -> BlockedBloom:
        """Add the column ``key``; executors set the bits, and only whole words reach the driver."""

        def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = np.zeros_like(self.words)
            for batch in batches:
                np.bitwise_or.at(own, *self.places(batch["key"].to_numpy(zero_copy_only=False)))
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(own[used].view(np.int64))], ["word", "bits"])

        merged = keys.mapInArrow(words, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits"))
        table = merged.toArrow()
        self.words[table["word"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
        return self

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        word, mask = self.places(keys)
        return self.words[word] & mask == mask


def filter_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule], word_bits: int = 17) -> DataFrame:
    """Allow or block every page by the longest rule that fits, else by the list.

    ``listed`` has a column ``url`` of URLs to block, in any spelling.  A
    Bloom filter of their canonical forms lets possible hits through; an exact
    join then settles them.

    Returns page_id, host, path, rule (null if none fits), listed and verdict.
    A null URL or one without ``://`` has an empty host and path and is never
    listed.  Repeated rows are judged each; repeated listings count once.
    """
    host, path = F.col("host"), F.col("path")
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host) + len(r.path)):  # later ones are longer and win
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        rule, verdict = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    listed_urls = stored(
        listed.select(canonical_url(url_host(F.col("url")), url_path(F.col("url"))).alias("listed_url"))
        .filter("listed_url != ''")
        .distinct()
    )
    bloom = BlockedBloom(word_bits).fill(listed_urls.select(F.xxhash64("listed_url").alias("key")))
    shared = pages.sparkSession.sparkContext.broadcast(bloom)

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = shared.value.may_hold(batch["key"].to_numpy(zero_copy_only=False))
            yield batch.drop_columns(["key"]).append_column("maybe", pa.array(hits))

    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = parsed.select("*", rule.alias("rule"), verdict.alias("ruled"), canonical_url(host, path).alias("canonical"))
    tested = stored(
        judged.withColumn("key", F.xxhash64("canonical")).mapInArrow(
            test, "page_id long, host string, path string, rule string, ruled string, canonical string, maybe boolean"
        )
    )
    output = ["page_id", "host", "path", "rule", "listed", F.coalesce("ruled", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict")]
    misses = tested.filter("not maybe").withColumn("listed", F.lit(False))
    hits = tested.filter("maybe").join(listed_urls, F.col("canonical") == F.col("listed_url"), "left")
    hits = hits.withColumn("listed", F.col("listed_url").isNotNull())
    return misses.select(*output).unionByName(hits.select(*output))
