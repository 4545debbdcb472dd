"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.textbytes import prefix_hashes, runs, span_hashes, text_slices

_CODES = np.arange(256)
_LOWER = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES).astype(np.uint8)
_LETTER = ((_LOWER >= 97) & (_LOWER <= 122)) | (_CODES >= 128)


def hashed_terms(data: np.ndarray, offsets: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of each text as bucket numbers, and where each text's terms begin.

    Terms are runs of letters, A-Z lower-cased, hashed to ``2 ** bits`` buckets.
    """
    starts, ends, bounds = runs(_LETTER[data], offsets)
    buckets = span_hashes(prefix_hashes(_LOWER[data]), starts, ends) >> np.uint64(64 - bits)
    doc = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(bounds))
    found = np.unique(doc << np.uint64(bits) | buckets)
    return (found & np.uint64((1 << bits) - 1)).astype(np.int64), np.searchsorted(found >> np.uint64(bits), np.arange(len(offsets)))


def interacting_terms(texts: list[np.ndarray], labels: np.ndarray, seen: np.ndarray, most_terms: int, min_chi2: float) -> np.ndarray:
    """Terms of pairs that tell a label which neither term tells.

    A pair counts if its texts have another share of label 1 than the texts of
    either term, by a chi-squared statistic of ``min_chi2`` against both.  The
    ``most_terms`` terms seen most often are paired, in a matrix of that size.
    """
    common = np.argsort(-seen, kind="stable")[:most_terms]
    common = common[seen[common] >= 10]
    place = np.full(len(seen), -1)
    place[common] = np.arange(len(common))
    both, toxic = np.zeros((2, len(common), len(common)), np.float32)
    for at in range(0, len(texts), 2048):
        block = np.zeros((min(2048, len(texts) - at), len(common)), np.float32)
        for row, terms in zip(block, texts[at : at + 2048]):
            known = place[terms]
            row[known[known >= 0]] = 1
        both += block.T @ block
        marked = block[labels[at : at + 2048] == 1]
        toxic += marked.T @ marked
    share = np.clip(np.diag(toxic) / np.maximum(np.diag(both), 1), 0.001, 0.999)
    beyond = (toxic - both * share) ** 2 / (both * (share * (1 - share)) + 1e-9)  # against the texts of the second term
    np.fill_diagonal(beyond, 0)
    expected = both * np.minimum(np.minimum(share, 1 - share), np.minimum(share, 1 - share)[:, None])
    pairs = (np.minimum(beyond, beyond.T) >= min_chi2) & (expected >= 1)
    return common[pairs.any(0)]


class FactorizationMachine:
    """Logistic model of single terms and of all pairs of terms in a text.

    A pair weighs the inner product of its terms' factors, so pairs such as an
    insult with the mention of a group count although neither term may.
    """

    def __init__(self, bits: int = 18, rank: int = 8, seed: int = 5):
        self.bits, self.bias = bits, 0.0
        self.weights = np.zeros(1 << bits, np.float32)
        self.factors = np.zeros((1 << bits, rank), np.float32)
        self.random = np.random.default_rng(seed)

    @staticmethod
    def _sum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Sums of the rows of each text, 0 for a text without terms."""
        total = np.zeros((len(bounds) - 1, *values.shape[1:]), np.float32)
        full = np.flatnonzero(np.diff(bounds))
        if len(full):
            total[full] = np.add.reduceat(values, bounds[full], axis=0)
        return total

    def raw(self, terms: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of each text, and the sums of its factors."""
        factors = self.factors[terms]
        sums = self._sum(factors, bounds)
        pairs = 0.5 * ((sums**2).sum(1) - self._sum((factors**2).sum(1), bounds))
        return self.bias + self._sum(self.weights[terms], bounds) + pairs, sums

    def score(self, terms: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(terms, bounds)[0].astype(np.float64), -40, 40)))

    def fit(
        self, texts: list[np.ndarray], labels: np.ndarray, min_chi2: float = 12.0, min_pair_chi2: float = 40.0,
        paired_terms: int = 2048, epochs: int = 40,
        batch: int = 64, rate: float = 0.1, penalty: float = 1e-4,
    ) -> FactorizationMachine:
        """AdaGrad on the terms that go with a label beyond chance; others weigh nothing.

        Most terms are rare and would only let the model learn its examples by
        heart, so a term takes part from a chi-squared statistic of ``min_chi2``, or
        as part of a pair that tells more than its terms (``interacting_terms``).
        The share of label 1 is taken out of the bias at the end: scores are
        those of a text that could as well be either, and do not fall because
        toxic examples are rare.
        """
        if not len(texts):
            return self
        share = np.clip(labels.mean(), 0.001, 0.999)
        self.bias = float(np.log(share / (1 - share)))
        seen = np.bincount(np.concatenate(texts), minlength=len(self.weights))
        toxic = np.bincount(np.concatenate(texts), np.repeat(labels, [len(t) for t in texts]), len(self.weights))
        expected = seen * share
        spread = expected * (1 - share) * (1 - seen / (len(texts) + 1)) + 1e-9
        alone = np.flatnonzero((toxic - expected) ** 2 / spread >= min_chi2)
        used = np.union1d(alone, interacting_terms(texts, labels, seen, paired_terms, min_pair_chi2))
        place = np.full(len(self.weights), -1)
        place[used] = np.arange(len(used))
        texts = [p[p >= 0] for p in (place[t] for t in texts)]
        small = FactorizationMachine(0, self.factors.shape[1])
        small.bias, small.weights = self.bias, np.zeros(len(used), np.float32)
        small.factors = self.random.normal(0, 0.01, (len(used), self.factors.shape[1])).astype(np.float32)
        seen_w, seen_f, seen_b = np.full(len(used), 1e-6), np.full(small.factors.shape, 1e-6), 1e-6
        for _ in range(epochs):
            order = self.random.permutation(len(texts))
            for at in range(0, len(order), batch):
                chosen = order[at : at + batch]
                terms = np.concatenate([texts[i] for i in chosen])
                bounds = np.concatenate([[0], np.cumsum([len(texts[i]) for i in chosen])])
                logit, sums = small.raw(terms, bounds)
                error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[chosen]
                each = np.repeat(error, np.diff(bounds))
                slope = each[:, None] * (np.repeat(sums, np.diff(bounds), axis=0) - small.factors[terms])
                step_w = np.bincount(terms, each, len(used)) / len(chosen) + penalty * small.weights
                step_f = np.stack([np.bincount(terms, s, len(used)) for s in slope.T], 1) / len(chosen) + penalty * small.factors
                seen_w, seen_f, seen_b = seen_w + step_w**2, seen_f + step_f**2, seen_b + error.mean() ** 2
                small.weights -= (rate * step_w / np.sqrt(seen_w)).astype(np.float32)
                small.factors -= (0.2 * rate * step_f / np.sqrt(seen_f)).astype(np.float32)
                small.bias -= float(rate * error.mean() / np.sqrt(seen_b))
        self.bias = small.bias - float(np.log(share / (1 - share)))
        self.weights[used], self.factors[used] = small.weights, small.factors
        return self


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 30_000, bits: int = 18) -> FactorizationMachine:
    """Fit a model on labelled documents: a seeded sample of at most ``max_rows`` of them.

    ``labels`` has doc_id and toxic (0 or 1; rows with null are left out).
    Executors turn the texts into bucket numbers, and only those reach the
    driver.  Without labelled documents every text scores 0.5.
    """

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                terms, bounds = hashed_terms(data, offsets, bits)
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(terms.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["toxic"], lists], ["doc_id", "toxic", "terms"])

    known = labels.filter("toxic is not null").select(F.col("doc_id").alias("labelled_id"), F.col("toxic").cast("int").alias("toxic"))
    sample = known.orderBy(F.xxhash64("labelled_id"), "labelled_id", "toxic").limit(max_rows)
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), F.col("doc_id") == F.col("labelled_id"))  # at most max_rows ids
        .select("doc_id", "toxic", "text")
        .mapInArrow(terms_of, "doc_id long, toxic int, terms array<int>")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
    )
    lists = rows["terms"].combine_chunks()
    values, cuts = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
    texts = np.split(values, cuts[:-1]) if len(rows) else []
    return FactorizationMachine(bits).fit(texts, rows["toxic"].to_numpy().astype(np.float64))


def score_toxicity(docs: DataFrame, model: FactorizationMachine, threshold: float = 0.7) -> DataFrame:
    """Score every whole text from 0 to 1, higher where label 1 is likelier.

    All columns and rows of ``docs`` stay; score and predicted (1 from
    ``threshold``) are added or replaced.  Null and empty texts score as texts
    without terms.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [shared.value.score(*hashed_terms(data, offsets, shared.value.bits)) for _, data, offsets in text_slices(batch)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return docs.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
