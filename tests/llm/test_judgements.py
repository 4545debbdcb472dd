import random
import re

import numpy as np
from pyspark.sql import functions as F

from churnlens.llm.components import component_ids
from churnlens.llm.privacy import _written, assign_surrogates, replace_personal_data
from churnlens.llm.toxicity import score_toxicity, train_toxicity
from churnlens.llm.urls import BlockedBloom, Rule, filter_urls
from churnlens.llm.vectors import near_vectors
from llm.corpora import documents, odd_texts, prose


def test_surrogates_keep_format_gender_and_identity(spark):
    # All persons, numbers and keys here are made up for the test.
    texts = [
        "Mail Ann.92@mail2.test.org or ANN.92@MAIL2.TEST.ORG, call +1 (293) 555-9179 or 293-555-9179.",
        "Mrs. Jane Doe wrote 4316-5226-7852-5456 and 4316522678525456 to Mr Jane Doe from 10.0.0.1, 1.2.3.4.5",
        'Г-н X, г-жа Иванова: token = "1eb9c654e721b4f812088970e66a6345cee33dd6"',
        "again Mrs Jane Doe", None, "", "no data 12 here",
    ]
    rows = replace_personal_data(documents(spark, texts), "key").orderBy("doc_id").collect()
    out = [r.text for r in rows]
    assert [r.n_replaced for r in rows] == [4, 5, 2, 1, 0, 0, 0] and out[4:] == texts[4:]
    assert all(r["size"] == 7 and r.path == "x" for r in rows)
    mails = out[0].split()[1], out[0].split()[3].rstrip(",")
    assert mails[0].upper() == mails[1] and "ann" not in out[0].lower()
    assert out[0].split("(")[1].rstrip(".").replace(") ", "-").split(" or ") == [out[0].split(" or ")[-1].rstrip(".")] * 2
    female, male = out[1].split(" wrote ")[0], out[1].split(" to ")[1].split(" from ")[0]
    assert female.startswith("Mrs. ") and female.endswith("na") and male.startswith("Mr ") and not male.endswith("na")
    assert out[3].removeprefix("again Mrs ") == female.removeprefix("Mrs. ")
    assert out[1].endswith("1.2.3.4.5") and "г-жа " in out[2] and "Иванова" not in out[2]
    assert out == [r.text for r in replace_personal_data(documents(spark, texts), "key").orderBy("doc_id").collect()]


def test_all_forms_of_a_name_and_number_are_replaced_alike(spark):
    # All persons and numbers here are made up for the test.
    texts = [
        "Mr. John McDonald left. Mr. McDonald's son saw John McDonald and McDonald; JOHN A. McDonald, Johnson.",
        "Mr. Jean-Luc Picard, Mrs O'Neill, Herr von der Aue-Lind and Mr. J.R. Ki-moon met Luc. O'Neill went.",
        "+44 20 7946 0958|020 7946 0958|+33 1 23 45 67 89|01 23 45 67 89|+49 (0)30 1234567|030/1234567|(495) 123-45-67",
        "On 01.02.2020 12:30 and 2020-01-15 10:00, 05/12/1999 1234, pages (1999) 123-130, 0.123 456 789 or 100 000",
    ]
    rows = replace_personal_data(documents(spark, texts), "key").orderBy("doc_id").collect()
    out = [r.text for r in rows]
    first, last = re.match(r"Mr\. (\w+) (\w+) left", out[0]).groups()
    assert out[0] == f"Mr. {first} {last} left. Mr. {last}'s son saw {first} {last} and {last}; {first.upper()} {out[0].split()[-3]} {last}, Johnson."
    assert re.fullmatch(r"Mr\. \w+ \w+, Mrs (\w+na), Herr von der \w+ and Mr\. \w+ \w+ \w+ met Luc\. \1 went\.", out[1])
    assert not re.search("Jean|Picard|Neill|Aue|Lind|moon", out[1])
    old, new = texts[2].split("|"), out[2].split("|")
    assert rows[2].n_replaced == 7 and all(a != b and re.sub(r"\d", "9", a) == re.sub(r"\d", "9", b) for a, b in zip(old, new))
    digits = [re.sub(r"\D", "", x) for x in new]
    assert all(digits[i][-9:] == digits[i + 1][-9:] for i in (0, 2, 4)) and [x[:3] for x in new[:5:2]] == ["+44", "+33", "+49"]
    assert out[3] == texts[3]


def test_colliding_surrogates_are_drawn_again(spark):
    # Two-digit numbers leave few surrogates, so many collide at first.
    entities = spark.range(10, 50).select(F.lit("number").alias("kind"), F.col("id").cast("string").alias("entity"))
    rows = assign_surrogates(entities, "key").collect()
    assert len(rows) == 40 and len({r.surrogate for r in rows}) == 40
    assert not {r.surrogate for r in rows} & {r.entity for r in rows}


def test_short_numbers_never_run_out(spark):
    # Made-up numbers: all two-digit ones are taken.
    entities = spark.createDataFrame([("number", f"{i:02}") for i in range(100)], "kind string, entity string")
    rows = assign_surrogates(entities, "key").collect()
    assert len({r.surrogate for r in rows} - {r.entity for r in rows}) == 100
    for entity, surrogate, mention, want in [("23", "98", "(2) 3", "(9) 8"), ("23", "4598", "+1 (2)-3", "+1 (459)-8"), ("2", "98", "2", "98")]:
        row = spark.createDataFrame([("number", mention, entity, surrogate)], "k string, m string, e string, s string")
        assert row.select(_written(F.col("k"), F.col("m"), F.col("e"), F.col("s"))).first()[0] == want


def test_surrogates_keep_greek_script_and_clashing_columns(spark):
    # Made-up persons.
    docs = documents(spark, ["Mr Παπαδης called", "nobody", None]).withColumn("n_replaced", F.lit(-1)).withColumn("row", F.lit("r"))
    rows = replace_personal_data(docs, "key").orderBy("doc_id").collect()
    assert [r.n_replaced for r in rows] == [1, 0, 0] and {r.row for r in rows} == {"r"}
    assert re.fullmatch(r"Mr [Α-Ωα-ω]+ called", rows[0].text) and "Παπαδης" not in rows[0].text
    kept = replace_personal_data(docs, "key", count=None)
    assert kept.columns == docs.columns and {r.n_replaced for r in kept.collect()} == {-1}
    assert [r.text for r in kept.orderBy("doc_id").collect()] == [r.text for r in rows]
    assert replace_personal_data(docs.limit(0), "key").count() == 0


def test_more_one_word_names_than_short_surrogates(spark):
    # Made-up names: more of them than there are names of four syllables.
    entities = spark.range(70_000).select(F.lit("name").alias("kind"), F.concat(F.lit("m x"), F.col("id")).alias("entity"))
    found = assign_surrogates(entities, "key").agg(F.count("*"), F.countDistinct("entity"), F.countDistinct("surrogate")).first()
    assert tuple(found) == (70_000,) * 3


def test_toxicity_learns_pairs_on_held_out_texts(spark):
    # Made-up labels: a text is toxic only if both marked words stand in it.
    draw = random.Random(3)
    texts, labels = [], []
    for i in range(1600):
        marks = [w for w in ("zzinsult", "zzgroup") if draw.random() < 0.5]
        texts.append(" ".join([prose(i, 20), *marks, prose(-i, 20)]))
        labels.append((i, int(len(marks) == 2), 5.0))
    docs = documents(spark, texts + odd_texts())
    known = spark.createDataFrame(labels, "doc_id long, toxic int, score double")
    model = train_toxicity(docs, known.filter("doc_id % 3 != 1"))
    scored = score_toxicity(docs, model)
    assert scored.count() == len(texts) + len(odd_texts()) and scored.filter("score is null").count() == 0
    held = scored.join(known.drop("score"), "doc_id").filter("doc_id % 3 = 1")
    assert held.filter((F.col("score") > 0.5) == (F.col("toxic") == 1)).count() >= 0.97 * held.count()


def test_toxicity_depends_on_a_pair_alone(spark):
    # Made-up labels: toxic if just one of the two marks stands in the text, so neither tells anything alone.
    draw = random.Random(4)
    texts, labels = [], []
    for i in range(2400):
        marks = [w for w in ("zzone", "zzother") if draw.random() < 0.5]
        texts.append(" ".join([prose(i, 10), *marks, prose(-i, 10)]))
        labels.append((i, int(len(marks) == 1)))
    docs, known = documents(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = train_toxicity(docs, known.filter("doc_id % 3 != 1"))

    def right() -> float:
        held = score_toxicity(docs, model).join(known, "doc_id").filter("doc_id % 3 = 1")
        return held.agg(F.avg(((F.col("score") > 0.5) == (F.col("toxic") == 1)).cast("double"))).first()[0]

    assert right() >= 0.95
    model.factors[:] = 0
    assert right() < 0.8


def test_toxicity_without_labels(spark):
    docs = documents(spark, ["some text", None])
    model = train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.score for r in score_toxicity(docs, model).collect()] == [0.5, 0.5]


def test_vector_links_match_all_pairs(spark):
    random_ = np.random.default_rng(2)
    centres = random_.normal(size=(300, 16))
    points = np.concatenate([centres, centres[:100] + random_.normal(0, 0.12, (100, 16)), np.repeat(centres[:1], 60, 0) + random_.normal(0, 0.05, (60, 16)), centres[5:7] * 3])
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    vectors = spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(odd)] + rows[:1], "vec_id long, embedding array<double>")
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    label = np.arange(len(near))
    for _ in range(len(near)):
        label = np.where(near, label, len(near)).min(1)
    for block_rows in (8192, 100):
        found = near_vectors(vectors, block_rows=block_rows).toPandas().set_index("vec_id").sort_index()
        assert list(found.n_links[: len(points)]) == list(near.sum(1) - 1)
        assert list(found.component_id[: len(points)]) == list(label)
        assert list(found.component_id[len(points) :]) == list(range(1000, 1006)) and found.kept[len(points) :].all()


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(60, 100)] + [(500, i) for i in range(501, 560)] + [(7, 7)]
    found = dict(component_ids(spark.createDataFrame(chain, "a long, b long")).collect())
    assert found == {i: 60 for i in range(60, 101)} | {i: 500 for i in range(500, 560)}


def test_urls_are_judged_by_longest_rule_then_by_list(spark):
    rules = [Rule("allow", "com", "/"), Rule("block", "a.com", "/x/"), Rule("allow", "www.a.com", "/x/"), Rule("block", "net", "/q/")]
    urls = {
        "https://a.com/x/1": "block", "http://WWW.A.com/x/1?y": "allow", "http://b.com/": "allow", "http://notnet/q/": "allow",
        "http://c.net/q/#z": "block", "https://m.bad.org/page.html#top": "block", "http://bad.org/page/?a=1": "block",
        "http://bad.org/other": "allow", "no scheme": "allow", None: "allow", "http://bad.com/page": "allow",
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    listed = spark.createDataFrame([("http://www.bad.org/page",), ("https://bad.com/page",), (None,)], "url string")
    rows = filter_urls(pages, listed, rules).orderBy("page_id").collect()
    assert [r.verdict for r in rows] == list(urls.values())
    assert (rows[1].host, rows[1].path, rows[1].rule) == ("www.a.com", "/x/1", "www.a.com/x/")
    assert rows[9].host == rows[9].path == "" and rows[9].rule is None


def test_bloom_filter_misses_nothing(spark):
    bloom = BlockedBloom(word_bits=12).fill(spark.range(5000).select(F.xxhash64("id").alias("key")))
    keys = spark.range(20000).select(F.xxhash64("id")).toPandas().to_numpy().ravel()
    hits = bloom.may_hold(keys)
    assert hits[:5000].all() and hits[5000:].mean() < 0.05
