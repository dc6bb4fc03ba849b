"""Spelling variants of made-up words, against all pairs of words compared in plain Python."""

from __future__ import annotations

import random

import pytest

from seatsense.llm.spelling import near_words, spelling_variants

SCHEMA = "doc_id long, text string, word string, n string"


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at + 1:] == b[at + 1:] if len(a) == len(b) else len(b) == len(a) + 1 and a[at:] == b[at + 1:])


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    """Number of near words and the most frequent one, for every word."""
    out = {}
    for word in counts:
        near = [w for w in counts if one_edit_apart(w, word)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        out[word] = len(near), best, counts.get(best)
    return out


def test_near_words_equal_all_pairs(spark):
    rnd = random.Random(5)
    words = {"".join(rnd.choice("abeétñ") for _ in range(rnd.randint(1, 6))) for _ in range(900)}
    words |= {"x" * 300, "x" * 301, "x" * 299 + "y", "ab" * 2000, "ab" * 2000 + "a", "ÿ", "×÷"}
    counts = {word: rnd.choice([3, 3, 7, 10**12]) for word in sorted(words)}
    got = near_words(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3))
    assert {r["word"]: (r["n_near"], r["near_word"], r["near_n"]) for r in got.collect()} == expected(counts)


def test_forms_and_roots(spark):
    texts = ["Letter letter LETTER, letter letter letter letter letter", "leter leter leter lete leter", "lettre-lettre lettre éclair éclair",
             None, "", "éclair Éclair 123", "leters leters", "leters"]
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)
    got = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling_variants(docs).collect()}
    # "leters" has "leter" for its near word, which isn't twice as frequent.
    assert got == {"letter": (None, "letter", 8, 1, None), "leter": ("letter", "letter", 4, 2, 8), "leters": (None, "leters", 3, 1, None),
                   "lettre": (None, "lettre", 3, 0, None), "éclair": (None, "éclair", 3, 0, None)}
    chain = spark.createDataFrame([(0, " ".join(["aaaaa"] * 3 + ["aaaaab"] * 6 + ["aaaabb"] * 12 + ["aaabbb"] * 24 + ["aabbbb"] * 48), None, None)], SCHEMA)
    assert {r["root"] for r in spelling_variants(chain).collect()} == {"aabbbb"}


@pytest.mark.parametrize("texts", [[], [None, ""], ["one two"]])
def test_without_words(spark, texts):
    docs = spark.createDataFrame([(None, t, None, None) for t in texts], SCHEMA)
    assert spelling_variants(docs).count() == 0
