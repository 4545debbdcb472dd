"""Quality scores from a sparse ensemble of rules over statistics of a text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.storage import stored
from churnlens.llm.textbytes import SPACE, mix, prefix_hashes, runs, span_hashes, text_slices

_CODES = np.arange(256)
_KINDS = {
    "upper": (_CODES >= 65) & (_CODES <= 90),
    "lower": (_CODES >= 97) & (_CODES <= 122),
    "digits": (_CODES >= 48) & (_CODES <= 57),
    "stops": np.isin(_CODES, list(b".,;:!?")),
    "symbols": np.isin(_CODES, list(b"#*$%&|<>@^~=+_\\/{}[]")),
    "lines": _CODES == 10,
}
#: What the rules ask about.  Shares are of the characters of words, or of words where the name says so.
STATISTICS = [
    "n_words", "word_length", "upper", "lower", "digits", "stops", "symbols", "words_per_line",
    "distinct_words", "repeated_triples", "short_words", "long_words", "commonest_word",
]
_STRUCT = "struct<" + ", ".join(f"{s}: double" for s in STATISTICS) + ">"


def _per_text(counted: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``counted`` from each bound to the next."""
    before = np.concatenate([[0], np.cumsum(counted, dtype=np.int64)])
    return before[bounds[1:]] - before[bounds[:-1]]


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """``STATISTICS`` of each text; all 0 for one without words."""
    starts, ends, bounds = runs(~SPACE[data], offsets)
    words = np.diff(bounds)
    first = (data & 0xC0) != 0x80  # every character has one such byte
    chars = _per_text(first & ~SPACE[data], offsets)
    counts = {name: _per_text(kind[data], offsets) for name, kind in _KINDS.items()}
    doc = np.repeat(np.arange(len(words)), words)
    prefixes, key = prefix_hashes(data), mix(np.arange(len(words), dtype=np.uint64) + np.uint64(1))
    _, at, copies = np.unique(span_hashes(prefixes, starts, ends) ^ key[doc], return_index=True, return_counts=True)
    commonest = np.zeros(len(words), np.int64)
    np.maximum.at(commonest, doc[at], copies)
    triple = np.flatnonzero(doc[2:] == doc[:-2]) if len(doc) > 2 else np.zeros(0, np.int64)
    _, new = np.unique(span_hashes(prefixes, starts[triple], ends[triple + 2]) ^ key[doc[triple]], return_index=True)
    triples, new_triples = (np.bincount(doc[x], minlength=len(words)) for x in (triple, triple[new]))
    chars_before = np.concatenate([[0], np.cumsum(first)])
    length = chars_before[ends] - chars_before[starts]
    n, c = np.maximum(words, 1), np.maximum(chars, 1)
    return {
        "n_words": words, "word_length": chars / n,
        **{name: counts[name] / c for name in ("upper", "lower", "digits", "stops", "symbols")},
        "words_per_line": words / (counts["lines"] + 1),
        "distinct_words": np.bincount(doc[at], minlength=len(words)) / n,
        "repeated_triples": (triples - new_triples) / np.maximum(triples, 1),
        "short_words": _per_text(length <= 2, bounds) / n, "long_words": _per_text(length >= 12, bounds) / n,
        "commonest_word": commonest / n,
    }


def _statistics(texts: pa.Array) -> pa.Array:
    parts = [text_statistics(data, offsets) for _, data, offsets in text_slices(pa.RecordBatch.from_arrays([texts], ["text"]))]
    columns = [np.concatenate([p[s] for p in parts]).astype(np.float64) if parts else np.zeros(0) for s in STATISTICS]
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], STATISTICS)


def statistics(text: str) -> Column:
    """``STATISTICS`` of a text column as a struct."""
    return F.arrow_udf(_statistics, _STRUCT)(text)


@dataclass(frozen=True, order=True)
class Rule:
    """A statistic must lie above ``low`` and not above ``high``, for each of ``ranges``."""

    ranges: tuple[tuple[str, float, float], ...]

    def column(self, struct: str) -> Column:
        """True where the statistics in a struct column meet the rule."""
        tests = []
        for name, low, high in self.ranges:
            value = F.col(f"{struct}.{name}")
            tests += [value > low] * (low > -np.inf) + [value <= high] * (high < np.inf)
        return reduce(lambda a, b: a & b, tests)


@dataclass(frozen=True)
class RuleEnsemble:
    """Log odds of label 1: ``bias`` and the weights of the rules that a text meets."""

    bias: float
    rules: tuple[tuple[float, Rule], ...]

    def score(self, struct: str) -> Column:
        total = F.lit(self.bias)
        for weight, rule in self.rules:
            total = total + F.when(rule.column(struct), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def _paths(node, ranges: dict[str, tuple[float, float]]) -> Iterator[Rule]:
    """The rule of every node below the root of a fitted tree."""
    if ranges:
        yield Rule(tuple(sorted((name, *span) for name, span in ranges.items())))
    if node.subtreeDepth():
        split = node.split()
        name, cut = STATISTICS[split.featureIndex()], split.threshold()
        low, high = ranges.get(name, (-np.inf, np.inf))
        yield from _paths(node.leftChild(), ranges | {name: (low, min(high, cut))})
        yield from _paths(node.rightChild(), ranges | {name: (max(low, cut), high)})


def train_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = 30_000, trees: int = 20, depth: int = 3, penalty: float = 0.001, seed: int = 11
) -> RuleEnsemble:
    """Fit rules on labelled documents: a seeded sample of at most ``max_rows`` of them.

    ``labels`` has doc_id and quality (0 or 1; rows with null are left out).
    The paths of a random forest over ``STATISTICS`` become rules, and a
    logistic regression with a lasso penalty leaves most of them without weight.
    Both classes weigh the same, however rare one is.  With one class or none
    among the examples, every text scores 0.5.
    """
    known = labels.filter("quality is not null").select(F.col("doc_id").alias("labelled_id"), F.col("quality").cast("double").alias("label"))
    sample = known.orderBy(F.xxhash64("labelled_id"), "labelled_id", "label").limit(max_rows)
    joined = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("labelled_id"))  # at most max_rows ids
    rows = stored(joined.select("doc_id", "label", statistics("text").alias("statistics")))
    counts = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleEnsemble(0.0, ())
    weight = F.when(F.col("label") == 1, sum(counts.values()) / counts[1.0]).otherwise(sum(counts.values()) / counts[0.0])
    rows = rows.repartition(8, "doc_id").sortWithinPartitions("doc_id", "label").withColumn("weight", weight)
    forest = RandomForestClassifier(
        featuresCol="values", weightCol="weight", numTrees=trees, maxDepth=depth, subsamplingRate=0.5, featureSubsetStrategy="onethird", seed=seed
    ).fit(rows.withColumn("values", array_to_vector(F.array(*[f"statistics.{s}" for s in STATISTICS]))))
    rules = sorted({rule for tree in forest.trees for rule in _paths(tree._java_obj.rootNode(), {})})
    if not rules:
        return RuleEnsemble(0.0, ())
    met = array_to_vector(F.array(*[r.column("statistics").cast("double") for r in rules]))
    lasso = LogisticRegression(featuresCol="values", weightCol="weight", elasticNetParam=1.0, regParam=penalty, standardization=False)
    model = lasso.fit(stored(rows.select("label", "weight", met.alias("values"))))
    weights = model.coefficients.toArray().tolist()
    return RuleEnsemble(float(model.intercept), tuple((w, r) for w, r in zip(weights, rules) if w))


def score_quality(docs: DataFrame, model: RuleEnsemble, threshold: float = 0.3) -> DataFrame:
    """Score every whole text from 0 to 1, higher where label 1 is likelier.

    All columns and rows of ``docs`` stay; statistics (a struct), score and
    predicted (1 from ``threshold``) are added or replaced.  Null, empty and
    blank texts are texts without words: all their statistics are 0.
    """
    scored = docs.withColumn("statistics", statistics("text")).withColumn("score", model.score("statistics"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
