import random
import re
from collections import Counter

import numpy as np
import pytest

from churnlens.llm import phrases
from churnlens.llm.phrases import collocations, phrase_counts
from llm.corpora import SCHEMA, odd_texts


def plain_counts(rows, depth=5):
    """Occurrences of all phrases by language, counted one by one."""
    found, sizes = Counter(), Counter()
    for text, lang in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            for i in range(len(words)):
                for k in range(1, min(depth, len(words) - i) + 1):
                    found[lang or "und", tuple(words[i : i + k])] += 1
    return found, sizes


def plain_collocations(rows, least, top):
    found, sizes = plain_counts(rows)
    often = {p: f for p, f in found.items() if len(p[1]) > 1 and f >= least}
    inside = {
        (lang, longer[i:j]) for (lang, longer), f in often.items() for i in range(len(longer)) for j in range(i + 2, len(longer) + 1)
        if j - i < len(longer) and found[lang, longer[i:j]] == f
    }
    out = []
    for (lang, p), a in often.items():
        if (lang, p) not in inside:
            cuts = [(1000 * a * sizes[lang] // (found[lang, p[:k]] * found[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            out.append((lang, -score, -a, " ".join(p).encode(), found[lang, p[:k]], found[lang, p[k:]]))
    ranks, result = Counter(), []
    for lang, score, a, phrase, left, right in sorted(out):
        ranks[lang] += 1
        if ranks[lang] <= top:
            result.append((lang, ranks[lang], phrase.decode(), -a, left, right, sizes[lang], -score))
    return result


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(6)
    words = ["the", "The", "of", "a", "é", "Á", "x\x01", "x", "漢字", "under", " ", "-"] + [f"w{i}" for i in range(30)]
    weights = [1 / (i + 1) for i in range(len(words))]
    passage = " ".join(draw.choices(words, k=9))
    texts = [
        "".join(w + draw.choice([" "] * 12 + ["  ", "\t", ". ", ",", "\n"]) for w in draw.choices(words, weights, k=draw.randint(1, 90)))
        + draw.choice(["", passage]) for _ in range(400)
    ]
    return [(t, draw.choice(["en", "en", "de", None, "und"])) for t in texts] + [(t, "en") for t in odd_texts()]


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, lang, "s", 0, 1, "p", 2) for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(5)


@pytest.mark.parametrize("subtree_rows", [4_000_000, 300])
def test_counts_match_a_plain_count(spark, rows, subtree_rows):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 700)  # phrases go on from batch to batch
    try:
        counts = phrase_counts(_docs(spark, rows), least=4, subtree_rows=subtree_rows).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    found, sizes = plain_counts(rows)
    assert len({(r.lang, r.phrase) for r in counts}) == len(counts)
    assert {(r.lang, tuple(r.phrase.split(" "))): r.f for r in counts} == {p: f for p, f in found.items() if f >= 4}
    assert all(r.n == sizes[r.lang] for r in counts)


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations_match_a_plain_search(spark, rows, top):
    found = [tuple(r) for r in collocations(_docs(spark, rows), least=5, top=top).orderBy("lang", "rank").collect()]
    assert found == plain_collocations(rows, 5, top) and len(found) > 20


def test_products_beyond_64_bits(spark):
    counts = [("en", "a b", 2, 3 * 10**9, 7 * 10**12), ("en", "a", 1, 5 * 10**9, 7 * 10**12), ("en", "b", 1, 4 * 10**9, 7 * 10**12)]
    table = spark.createDataFrame(counts, "lang string, phrase string, words int, f long, n long")
    row = phrases.best_cuts(table).first()
    assert row.score == 1000 * 3 * 10**9 * 7 * 10**12 // (5 * 10**9 * 4 * 10**9)


def test_tallies_are_handed_on_when_they_grow_long(monkeypatch):
    monkeypatch.setattr(phrases, "TALLY_ROWS", 10)
    found = [np.arange(i % 40, dtype=np.uint64) for i in range(60)]
    tables = [t.to_pydict() for t in phrases._tally(iter(found))]
    total = Counter()
    for t in tables:
        total.update(dict(zip(t["key"], t["n"])))
    assert len(tables) > 1 and total == Counter(x for f in found for x in f.tolist())


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
