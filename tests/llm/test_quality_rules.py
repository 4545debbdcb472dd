import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.llm.rules import Rule, RuleEnsemble, score_quality, statistics, train_quality
from llm.corpora import SCHEMA, documents, odd_texts, prose


def test_statistics_match_a_plain_count(spark):
    texts = odd_texts() + ["Über, straße! of OF of", "a b c a b c\n\n12 | x"]
    rows = documents(spark, texts).select("doc_id", statistics("text").alias("s")).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        words = (text or "").replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        n, chars = max(len(words), 1), max(sum(map(len, words)), 1)
        triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        expected = {
            "n_words": len(words), "word_length": sum(map(len, words)) / n, "upper": sum("A" <= c <= "Z" for c in text or "") / chars,
            "digits": sum("0" <= c <= "9" for c in text or "") / chars, "distinct_words": len(set(words)) / n,
            "repeated_triples": (len(triples) - len(set(triples))) / max(len(triples), 1),
            "words_per_line": len(words) / ((text or "").count("\n") + 1),
            "short_words": sum(len(w) <= 2 for w in words) / n, "commonest_word": max(Counter(words).values(), default=0) / n,
        }
        assert {k: row.s[k] for k in expected} == pytest.approx(expected), text


def test_quality_of_held_out_texts(spark):
    # Made-up labels: texts that shout or repeat themselves are poor.
    draw, texts, labels = random.Random(8), [], []
    for i in range(900):
        text, kind = prose(i, draw.randint(20, 80)), draw.randrange(4)
        texts.append([text, text, text.upper(), " ".join(text.split()[:6] * 8)][kind])
        labels.append((i, int(kind < 2), 7.0))
    docs, known = documents(spark, texts + odd_texts()), spark.createDataFrame(labels, "doc_id long, quality int, score double")
    model = train_quality(docs, known.filter("doc_id % 3 != 1"))
    assert 0 < len(model.rules) < 60
    scored = score_quality(docs, model)
    assert scored.count() == len(texts) + len(odd_texts()) and scored.filter("score between 0 and 1").count() == scored.count()
    held = scored.drop("score").join(known, "doc_id").filter("doc_id % 3 = 1")
    assert held.filter("predicted = quality").count() >= 0.98 * held.count()


def test_weights_of_the_rules_that_are_met_add_up(spark):
    rules = ((1.5, Rule((("n_words", 1.0, 3.0),))), (-2.0, Rule((("n_words", 2.0, np.inf), ("upper", -np.inf, 0.0)))))
    docs = documents(spark, ["a", "a b", "a b c", "A b c", "a b c d"])
    scores = [r.score for r in score_quality(docs, RuleEnsemble(0.5, rules)).orderBy("doc_id").collect()]
    assert scores == pytest.approx([1 / (1 + np.exp(-x)) for x in (0.5, 2.0, 0.0, 2.0, -1.5)])


def test_no_labels_one_class_and_no_documents(spark):
    docs, none = documents(spark, ["some text", None]), spark.createDataFrame([], "doc_id long, quality int")
    for labels in (none, spark.createDataFrame([(0, 1), (1, None)], "doc_id long, quality int")):
        assert [r.score for r in score_quality(docs, train_quality(docs, labels)).collect()] == [0.5, 0.5]
    assert score_quality(spark.createDataFrame([], SCHEMA), RuleEnsemble(0.0, ())).agg(F.count("score")).first()[0] == 0
