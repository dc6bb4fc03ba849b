"""The Merkle manifest of made-up documents, against trees built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from seatsense.llm.manifest import check_documents, folded, manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, proof string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars, *_) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0]


def made_up(languages: dict[str | None, int]) -> list[tuple]:
    rows, n = [], 0
    for lang, many in languages.items():
        for _ in range(many):
            rows.append((n, None if n % 50 == 1 else f"text é {n}", lang, None if n % 9 == 0 else "s", n, "x", None))
            n += 1
    return rows


@pytest.mark.parametrize("languages", [{"en": 1}, {"en": 257, None: 3, "": 1, "é": 2}, {"en": 1030, "de": 256}, {"a": 5, "b": 513, "c": 1}])
def test_roots_and_proofs(spark, languages):
    rows = made_up(languages)
    subroots = {lang: root([leaf(*r) for r in rows if r[2] == lang]) for lang in languages}
    whole = root([subroots[lang] for lang in sorted(languages, key=lambda x: (x is not None, (x or "").encode()))])
    got = manifest(spark.createDataFrame(rows, SCHEMA).repartition(5)).withColumn("folded", folded(F.col("leaf"), F.col("proof"))).collect()
    assert {r["doc_id"]: (r["leaf"], r["subroot"]) for r in got} == {r[0]: (leaf(*r), subroots[r[2]]) for r in rows}
    assert {(r["root"], r["folded"]) for r in got} == {(whole, whole)}


def test_changed_documents_are_found(spark):
    """Made-up changes of every kind, repeated rows and a row without an id."""
    rows = [*made_up({"en": 20, "de": 3}), (None, "no id", None, None, None, None, None)]
    rows += [rows[4], rows[4]]
    docs = spark.createDataFrame(rows, SCHEMA)
    published = manifest(docs)
    assert published.count() == len(rows)
    assert check_documents(docs, published).where("verified").count() == len(rows)
    changed = docs.withColumn("text", F.when(F.col("doc_id") == 3, "forged").otherwise(F.col("text"))).withColumn(
        "lang", F.when(F.col("doc_id") == 5, "de").otherwise(F.col("lang"))).withColumn(
        "source", F.when(F.col("doc_id") == 9, "").otherwise(F.col("source"))).withColumn(
        "doc_id", F.when(F.col("doc_id") == 7, 700).otherwise(F.col("doc_id")))
    checked = check_documents(changed, published)
    assert checked.count() == len(rows)
    assert {r["doc_id"] for r in checked.where("NOT verified").collect()} == {3, 5, 9, 700}
    assert checked.where("doc_id = 700 AND root IS NULL AND folded_root IS NULL").count() == 1


def test_without_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert manifest(none).count() == 0
    assert check_documents(none, manifest(none)).count() == 0
