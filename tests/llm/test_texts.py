import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from churnlens.llm.mixing import mix_sources
from churnlens.llm.pieces import decode_pieces, encode_pieces
from churnlens.llm.quality import line_quality
from churnlens.llm.repeats import remove_repeats, repeated_spans
from churnlens.llm.sharding import shard_by_size
from churnlens.llm.shingles import chosen_paths, near_duplicates
from llm.corpora import SCHEMA, documents, odd_texts, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def test_shards_have_near_equal_bytes_and_gapless_slots(spark):
    texts = [prose(i, 20 + i % 60) for i in range(1500)] + ["same text"] * 700 + odd_texts()[:4]
    rows = shard_by_size(documents(spark, texts), shards=8).toPandas()
    assert sorted(rows.doc_id) == list(range(len(texts)))
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() < 0.03 * sizes.mean()
    assert all(sorted(s) == list(range(len(s))) for s in rows.groupby("shard")["slot"].apply(list))
    assert rows.set_index("doc_id")["size"][len(texts) - 4] == 16  # a null text


def test_equal_texts_share_a_shard(spark):
    rows = shard_by_size(documents(spark, [prose(i // 2, 30) for i in range(2000)]), shards=4).toPandas()
    assert (rows.groupby("text_crc32")["shard"].nunique() == 1).all()


def test_groups_up_to_a_shard_stay_whole_and_sizes_stay_near_equal(spark):
    large = {prose(-i, 30): n for i, n in enumerate([400, 90, 60, 41, 25, 12, 12, 9, 5, 5, 4, 3, 2, 2])}  # 400 fill two shards
    texts = [prose(i, 30) for i in range(700)] + [t for t, n in large.items() for _ in range(n)]
    rows = shard_by_size(documents(spark, texts), shards=8, sample_rows=40).toPandas()
    shards = rows.groupby("text_crc32")["shard"].nunique()
    assert (shards > 1).sum() == 1 and len(rows) == len(texts)
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() < 0.05 * sizes.mean()
    assert all(sorted(s) == list(range(len(s))) for s in rows.groupby("shard")["slot"].apply(list))


def test_mix_meets_targets_and_repeats_nothing_too_often(spark):
    docs = documents(spark, [prose(i, 10 + i % 50) for i in range(1200)] + odd_texts()[:5], ("a",) * 9 + ("b", "c", None))
    rows = mix_sources(docs).toPandas()
    assert len(rows) == 1205 and (rows.taken <= 3 * rows["size"]).all()
    by_source = rows.fillna({"source": "null"}).groupby("source").agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert by_source.target.sum() == pytest.approx(by_source["size"].sum())
    assert ((by_source.taken - by_source.target).abs() <= 60).all()
    # c has a twelfth of the texts but weight 3 of 7, so it is held at three rounds.
    assert by_source.target["c"] == 3 * by_source["size"]["c"]
    assert rows.taken.sum() == mix_sources(docs).agg(F.sum("taken")).first()[0]


def test_mix_follows_given_weights(spark):
    docs = documents(spark, [prose(i, 20) for i in range(400)], ("a", "b", None, "d"))
    weights = spark.createDataFrame([("a", 1.0), ("b", 2.0), (None, 5.0), ("unused", 9.0)], "source string, weight double")
    targets = {r.source: r.target for r in mix_sources(docs, weights).select("source", "target").distinct().collect()}
    assert targets == pytest.approx({"a": 1000, "b": 2000, None: 5000, "d": 0})


def test_line_quality_counts_match_a_plain_count(spark):
    texts = odd_texts() + ["a b c d e f a b c d e", "# | <x>\n# | <x>"]
    rows = line_quality(documents(spark, texts)).toPandas().set_index("doc_id")
    for i, text in enumerate(texts):
        found, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        windows = Counter(tuple(found[k : k + 5]) for k in range(len(found) - 4))
        again = {k + j for k in range(len(found) - 4) if windows[tuple(found[k : k + 5])] > 1 for j in range(5)}
        symbols = sum((text or "").count(c) for c in "#*$%&|<>")
        expected = [len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(again)]
        assert list(rows.loc[i, ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]]) == expected, i
        assert rows.base_failed[i] == (len(found) < 10 or 100 * len(again) > 20 * len(found))


def test_documents_made_of_lines_common_in_their_host_go(spark):
    menu = "home about contact privacy terms help jobs press\nall rights reserved by the owner 2020"
    texts = [menu.replace("2020", str(2000 + i)) for i in range(15)] + [menu + "\n" + prose(i, 80) for i in range(15)]
    rows = line_quality(documents(spark, texts, ("a",))).toPandas().sort_values("doc_id")
    assert not rows.base_failed.any()
    assert list(rows.kept) == [False] * 15 + [True] * 15


def test_lines_common_in_their_host_are_taken_out(spark):
    frames = ["{}", "Menu 1\n{}", "{}\n menu 2 ", "{}\n\nMENU 3\nmenu 4\n", "menu 5\n{}\nmenu 6\nend é\nmenu 7", "menu 8", "menu 9\n\nmenu 9"]
    texts = [f.format(prose(i, 20)) for i in range(4) for f in frames] + [None, ""]
    rows = line_quality(documents(spark, texts, ("a",))).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        left = text and "\n".join(x for x in text.split("\n") if not re.fullmatch(r"\s*menu \d\s*", x.lower()))
        assert row.text == left
        assert row.n_boilerplate_words == len(words(text)) - len(words(left))


def test_common_lines_stay_common_as_their_host_grows(spark):
    menu = "home about contact privacy terms help jobs press and more"
    for others in (0, 1500):
        docs = documents(spark, [menu] * 11 + [f"text {prose(i, 12)}" for i in range(others)], ("a",))
        assert line_quality(docs).filter("doc_id < 11").agg(F.max("kept"), F.max("text")).first() == (False, "")


def test_near_duplicates_match_all_pairs(spark):
    base = prose(9, 200).split()
    near = [" ".join(base[:i] + [f"new{i}"] + base[i + 1 :]) for i in range(0, 200, 4)]
    texts = odd_texts() + near
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := words(t)) else set() for t in texts]
    linked = [[j for j, b in enumerate(sets) if j != i and a and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    docs = documents(spark, texts)
    for small, block in ((256, 1024), (8, 16)):  # the second cuts the large group into blocks
        rows = near_duplicates(docs, small=small, block_rows=block).toPandas().set_index("doc_id").sort_index()
        assert list(rows.n_links) == [len(x) for x in linked]
        assert all(rows.class_id[i] == rows.class_id[j] for i, x in enumerate(linked) for j in x)
        assert rows.kept.sum() == rows.class_id.nunique()
    assert len(near_duplicates(docs.unionByName(docs)).collect()) == len(texts)


def test_buckets_with_an_equal_sum_of_short_hashes_both_stay(spark):
    short = spark.range(6000).select(F.xxhash64("id").bitwiseAND(2**40 - 1)).toPandas().to_numpy().ravel()
    one, two = np.triu_indices(len(short), 1)
    sums = short[one] + short[two]
    order = np.argsort(sums)
    at = np.flatnonzero(np.diff(sums[order]) == 0)[0]
    pairs = [(int(one[i]), int(two[i])) for i in order[at : at + 2]]
    sketches = spark.createDataFrame([(i, [k] * 32) for k, pair in enumerate(pairs) for i in pair], "rep long, sketch array<int>")
    assert {r.rep for r in chosen_paths(sketches, 3, 2, 256, 4).collect()} == {i for pair in pairs for i in pair}


@pytest.mark.parametrize("common", [2000, 1])
def test_repeated_strings_are_removed_exactly(spark, common, monkeypatch):
    monkeypatch.setattr(repeated_spans, "__defaults__", (200, common))
    texts = odd_texts()
    data = [(t or "").encode() for t in texts]
    windows = Counter(d[k : k + 200] for d in data for k in range(len(d) - 199))
    rows = remove_repeats(documents(spark, texts)).toPandas().set_index("doc_id")
    for i, d in enumerate(data):
        gone = {b for k in range(len(d) - 199) if windows[d[k : k + 200]] > 1 for b in range(k, k + 200)}
        assert bytes(rows.kept[i]) == bytes(x for k, x in enumerate(d) if k not in gone), i
        assert len(rows.spans[i]) == sum(k - 1 not in gone for k in gone)


def test_pieces_decode_to_the_same_text_and_vary_by_seed(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = odd_texts() + [" two  spaces ", "▁", "z" * 700, "漢字かな交じり文" * 60]
    docs = documents(spark, texts)
    seen = []
    for dropout, seed in ((0.0, 1), (0.3, 1), (0.3, 1), (0.3, 2), (1.0, 1)):
        encoded = encode_pieces(docs, model, dropout, seed)
        assert [r.text for r in decode_pieces(encoded, model).orderBy("doc_id").collect()] == texts
        seen.append([r.pieces for r in encoded.orderBy("doc_id").collect()])
    assert seen[1] == seen[2] and seen[1] != seen[3] and seen[0] != seen[1]
    plain = sentencepiece.SentencePieceProcessor(model_file=model)
    assert all(p == plain.encode(t) for t, p in zip(texts, seen[0]) if t is not None and "▁" not in t)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    for job in (shard_by_size, mix_sources, line_quality, near_duplicates, remove_repeats):
        assert job(none).count() == 0


def test_digest_of_kept_bytes(spark):
    row = remove_repeats(documents(spark, ["short"])).select(F.sha2("kept", 256)).first()
    assert row[0] == hashlib.sha256(b"short").hexdigest()
