"""Score documents by how usual their word pairs are in the rest of the corpus.

The model is a bigram model with stupid backoff: a word's score is how often its pair
with the word before is seen in other documents, over how often that word is seen;
an unseen pair falls back to the word's own share, discounted. Words and pairs are told
apart by 64-bit hashes.

Documents are spread over blocks of limited size. Each block counts its words and pairs
and sends every distinct one once to the range of hashes that it belongs to; there the
counts of all blocks are summed up, and each block gets back the totals of what it sent,
in the same order. So the most frequent word costs no more than one entry for each block,
nothing is broadcast, and an entry takes little more than its hash in the shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatsense.llm.batches import Words, mixed, slices
from seatsense.llm.storage import read_corpus, ship_package, stored

#: Mean size of a block's texts. There are as many ranges of hashes as blocks.
BLOCK_BYTES = 8 << 20
BACKOFF = 0.4


def _ngrams(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document and hash of each word, A-Z lowered; place of the first word, and hash, of each pair inside a document."""
    docs, words = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for first, raw, offsets in slices(pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())):
        found = Words(raw, offsets, lower=True)
        docs.append(found.doc + first)
        words.append(found.hash)
    doc, word = np.concatenate(docs), np.concatenate(words)
    at = np.flatnonzero(doc[1:] == doc[:-1])
    return doc, word, at, mixed(mixed(word[at] + np.uint64(1)) + word[at + 1])


def _block_counts(blocks: int):
    """For one block: its distinct words and pairs with their counts, one row for each range of hashes."""
    def run(texts: pa.Table) -> pa.Table:
        _, word, _, pair = _ngrams(texts["text"])
        keys, times = np.unique(np.concatenate([word, pair]), return_counts=True)
        part = ((keys >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
        parts, starts = np.unique(part, return_index=True)
        ends = np.r_[starts[1:], len(keys)].astype(np.int64)
        return pa.table({"block": pa.array([texts["block"][0].as_py()] * len(parts), pa.int64()), "part": pa.array(parts, pa.int64()),
                         "keys": pa.array([keys[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                         "times": pa.array([times[a:b].astype(np.uint32).tobytes() for a, b in zip(starts, ends)], pa.binary())})
    return run


def _joined(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """The numbers of all rows of a binary column, one row after another."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _totals(sent: pa.Table) -> pa.Table:
    """For one range of hashes: the corpus totals of the entries that each block sent, in the order sent."""
    _, entry = np.unique(_joined(sent["keys"], np.uint64), return_inverse=True)
    totals = np.bincount(entry, _joined(sent["times"], np.uint32)).astype(np.uint64)[entry]
    ends = np.cumsum([len(k) // 8 for k in sent["keys"].to_pylist()])
    return pa.table({"block": sent["block"], "part": sent["part"],
                     "totals": pa.array([t.tobytes() for t in np.split(totals, ends[:-1])], pa.binary())})


def _block_scores(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """For one block: number of words and sum of log scores of each text, and how many of these lack the corpus size."""
    doc, word, at, pair = _ngrams(texts["text"])
    totals = _joined(answers.sort_by("part")["totals"], np.uint64).astype(np.int64)
    _, entry = np.unique(np.concatenate([word, pair]), return_inverse=True)
    times, seen = totals[entry[:len(word)]], totals[entry[len(word):]]
    _, same, own = np.unique(mixed(pair + mixed(doc[at].astype(np.uint64))), return_inverse=True, return_counts=True)
    others = seen - own[same]
    score, alone = np.log(times), np.ones(len(word), bool)
    alone[at + 1] = others == 0
    score[at + 1] = np.where(others > 0, np.log(np.maximum(others, 1) / times[at]), np.log(BACKOFF * times[at + 1]))
    n = texts.num_rows
    return pa.table({"doc_id": texts["doc_id"], "n_words": pa.array(np.bincount(doc, minlength=n), pa.int64()),
                     "score": pa.array(np.bincount(doc, score, n), pa.float64()),
                     "alone": pa.array(np.bincount(doc[alone], minlength=n), pa.int64())})


def score_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``score``, the mean log score of a document's words.

    The first word of a text is scored by its share of all words. Rows that share a ``doc_id`` are scored
    together. Without words, or with NULL text, ``score`` is NULL.
    """
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    texts = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"),
                        F.col("doc_id").cast("long").alias("doc_id"), "text").groupBy("block")
    counts = texts.applyInArrow(_block_counts(blocks), "block long, part long, keys binary, times binary")
    answers = counts.groupBy("part").applyInArrow(_totals, "block long, part long, totals binary")
    scores = stored(texts.cogroup(answers.groupBy("block")).applyInArrow(
        _block_scores, "doc_id long, n_words long, score double, alone long"), "document-scores")
    words = scores.agg(F.sum("n_words")).first()[0] or 1
    total = F.sum("score") - F.sum("alone") * F.log(F.lit(float(words)))
    return (scores.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), total.alias("sum"))
            .select("doc_id", "n_words", F.try_divide("sum", "n_words").alias("score")))


def lm_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: number of words and mean log score under the rest of the corpus."""
    return score_documents(read_corpus(spark, source_dir).select("doc_id", "text"))
