"""Small corpora that the tests make up, with the odd rows that real ones have."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, path string, copies int"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7))) for _ in range(words))


def documents(spark, texts, sources=("a", "b", None)):
    """Documents with ids from 0 and more columns, named like some that the operators use themselves."""
    rows = [(i, t, "en", sources[i % len(sources)], None, 7, "x", 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list:
    """Null, empty and blank texts, ties, copies, near copies, shared passages and a very long text."""
    base, passage = prose(1, 120), prose(2, 60)
    near = base.split()
    near[50] = "changed"
    return [
        None, "", " \n\t ", "one", "one", base, base, " ".join(near), prose(3, 40) + "\n" + passage + "\n" + prose(4, 40),
        passage + " " + prose(5, 90), "x" * 450, "é漢🎉▁ " * 80, prose(6, 6000), prose(7, 30) + " " + base, base.upper(), "a\nb\na\n\nb b b",
    ]
