"""Text statistics against plain Python, and verdicts on small sources."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from seatsense.llm import quality


def counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(n - 1 for n in lines.values()), len(repeated))


def test_statistics_equal_plain_python(spark):
    rnd = random.Random(8)
    texts = [None, "", "\n\n", " a", "é 日本 é\né 日本 é\n", "a b c a b c a b c", "x\n x\nx\n\nx"]
    texts += ["".join(rnd.choice(["a", "b", "é", "|", "#", " ", " ", "\n", "\t", " "]) for _ in range(rnd.randrange(200))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: tuple(r[c] for c in quality.STATISTICS[:5]) for r in quality.with_statistics(docs, ["doc_id"]).collect()}
    assert got == {i: counts(t) for i, t in enumerate(texts)}


def test_one_more_document_hardly_changes_distances(spark):
    """Made-up statistics of a large source and a small one that grows by a document at a time."""
    schema = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in quality.STATISTICS)
    rnd = random.Random(4)

    def row(i: int, source: str) -> tuple:
        n = rnd.randrange(200, 400)
        return (i, "en", source, n, 5 * n + rnd.randrange(n), 0, 0, rnd.randrange(20), rnd.randrange(50), 5 * n)

    large, small = [row(i, "a") for i in range(600)], [row(1000 + i, "b") for i in range(201)]

    def distances(n: int) -> dict[int, float]:
        return {r["doc_id"]: r["distance"] for r in quality.judge(spark.createDataFrame(large + small[:n], schema)).collect()}

    before, after = distances(199), distances(201)
    assert all(after[i] == pytest.approx(before[i], rel=0.1, abs=0.1) for i in before)
