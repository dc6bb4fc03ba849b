"""Toxicity: a linear-chain conditional random field tags toxic words, documents get scores.

Only documents carry labels. Words and word beginnings found far more often in
toxic than in clean labelled documents label the tokens of toxic documents;
from these the field learns how strongly each feature speaks for a toxic word and
how such words follow each other. Forward-backward marginals over windows of
words then give each word's probability; a document's score comes from the sum
and the peak of the probabilities of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatsense.llm.batches import Words, mixed, slices
from seatsense.llm.storage import packed, read_corpus, ship_package

#: Most labelled documents that the model is fitted on: clean ones, toxic ones.
TRAINING_DOCUMENTS = (2_400, 800)
#: Words of one chain.
CHAIN = 64
#: Bytes of word beginnings used as features, besides the whole word.
BEGINNINGS = (4, 5, 6)
#: A toxic feature is at least this many times as frequent in toxic documents.
LIFT = 15.0
STEPS = 120
STEP_SIZE = 0.15
SHRINK = 1e-3
TAGGED = 0.5


@dataclass
class ToxicityModel:
    """Weights of a fitted field; ``keys`` are sorted hashes of the features it knows."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float
    links: np.ndarray
    score: np.ndarray


def _features(words: Words) -> np.ndarray:
    """Hashes of each word's features, one row per word; a word too short for a beginning repeats itself."""
    columns = [words.hash]
    for size in BEGINNINGS:
        long_enough = words.end - words.start > size
        start = words.stretch(words.start, np.minimum(words.start + size, words.end))
        columns.append(np.where(long_enough, start ^ np.uint64(size), words.hash))
    return np.stack(columns, 1)


def _known(keys: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Place of each feature in ``keys``, or ``len(keys)`` where it isn't known."""
    if len(keys) == 0:
        return np.zeros(features.shape, np.int64)
    place = np.minimum(np.searchsorted(keys, features), len(keys) - 1)
    return np.where(keys[place] == features, place, len(keys))


def marginals(toxic: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains of equal length.

    ``toxic[chain, word]`` is the log-odds that the word's features give to the toxic state, and
    ``links`` the 2 x 2 log-weights of following states. Returns each word's
    probability of being toxic, and the expected number of each pair of following states.
    """
    chains, length = toxic.shape
    odds = np.stack([np.ones_like(toxic), np.exp(np.clip(toxic, -30, 30))], 2)
    move = np.exp(links)
    ahead, behind = np.empty_like(odds), np.ones_like(odds)
    ahead[:, 0] = odds[:, 0] / odds[:, 0].sum(1, keepdims=True)
    for t in range(1, length):
        step = (ahead[:, t - 1] @ move) * odds[:, t]
        ahead[:, t] = step / step.sum(1, keepdims=True)
    for t in range(length - 2, -1, -1):
        step = (behind[:, t + 1] * odds[:, t + 1]) @ move.T
        behind[:, t] = step / step.sum(1, keepdims=True)
    both = ahead * behind
    pairs = ahead[:, :-1, :, None] * move * (behind * odds)[:, 1:, None, :]
    pairs = (pairs / np.maximum(pairs.sum((2, 3), keepdims=True), 1e-300)).sum((0, 1))
    return both[..., 1] / both.sum(2), pairs


def _chains(doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Row and place of each word when every document is cut into chains."""
    starts = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]]) if len(doc) else np.zeros(0, np.int64)
    sizes = np.diff(np.r_[starts, len(doc)])
    place = np.arange(len(doc)) - np.repeat(starts, sizes)
    rows = -(-sizes // CHAIN)
    first = np.repeat(np.cumsum(rows) - rows, sizes)
    return first + place // CHAIN, place % CHAIN, int(rows.sum())


def word_probabilities(words: Words, model: ToxicityModel) -> np.ndarray:
    """Each word's marginal probability of being toxic.

    Chains without any known feature all have the same small marginals; only the others are computed.
    """
    place = _known(model.keys, _features(words))
    lift = np.append(model.weights, 0.0)[place].sum(1)
    row, column, rows = _chains(words.doc)
    live = np.zeros(rows, bool)
    live[row[(place < len(model.keys)).any(1)]] = True
    chosen = live[row]
    index = np.cumsum(live) - 1
    grid = np.full((int(live.sum()), CHAIN), model.bias)
    grid[index[row[chosen]], column[chosen]] += lift[chosen]
    out = np.zeros(len(words.start))
    if len(grid):
        out[chosen] = marginals(grid, model.links)[0][index[row[chosen]], column[chosen]]
    return out


def _evidence(doc: np.ndarray, probability: np.ndarray, documents: int) -> np.ndarray:
    """Per document: 1, the logarithm of the number of tagged words expected, and the highest marginal."""
    tagged = probability >= TAGGED
    total = np.bincount(doc[tagged], probability[tagged], documents)
    peak = np.zeros(documents)
    np.maximum.at(peak, doc, probability)
    return np.stack([np.ones(documents), np.log1p(total), peak], 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _toxic_features(features: np.ndarray, doc: np.ndarray, labels: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Sorted hashes of the features that speak for toxic documents beyond chance.

    A feature is counted once for each pair of neighbouring words it is seen
    between, so that copies of one document don't count as evidence of their own. It
    is kept if its excess in toxic documents is too unlikely for a vocabulary of this size.
    """
    word = features[:, 0]
    around = np.r_[np.uint64(0), word[:-1]] * np.uint64(3) ^ np.r_[word[1:], np.uint64(0)]
    toxic = labels[doc] == 1

    def uses(of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        seen = [f[of][np.unique(mixed(f[of]) ^ around[of], return_index=True)[1]] for f in features.T]
        return np.unique(np.concatenate(seen), return_counts=True)

    keys, hits = uses(toxic)
    clean, counts = uses(~toxic)
    place = _known(clean, keys)
    misses = np.append(counts, 0)[place].astype(float)
    share = n[1] / n.sum()
    expected = (hits + misses) * share
    surprise = hits * np.log(hits / expected) + misses * np.log(np.maximum(misses, 1) / ((hits + misses) * (1 - share)))
    return keys[(hits / n[1] >= LIFT * (misses + 0.5) / n[0]) & (surprise >= np.log(len(keys) + 1))]


def fit(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Fit the field and the document score on labelled texts (1: toxic)."""
    parts = [(first, Words(raw, offsets, lower=True)) for first, raw, offsets in slices(texts)]
    doc = np.concatenate([first + w.doc for first, w in parts] or [np.zeros(0, np.int64)])
    features = np.concatenate([_features(w) for _, w in parts] or [np.zeros((0, 4), np.uint64)])
    n = np.bincount(labels, minlength=2).astype(float)
    if min(n) == 0:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -8.0, np.zeros((2, 2)),
                             np.array([3.0 if n[1] > n[0] else -3.0, 0.0, 0.0]))

    keys = _toxic_features(features, doc, labels, n)
    place = _known(keys, features)
    known = (place < len(keys)).any(1)
    goal = known & (labels[doc] == 1)
    row, column, rows = _chains(doc)
    grid_place = np.full((rows, CHAIN, features.shape[1]), len(keys))
    grid_place[row, column] = place
    truth = np.zeros((rows, CHAIN))
    truth[row, column] = goal
    live = (grid_place < len(keys)).any((1, 2))
    live[:: 10] = True  # and chains without any known feature
    grid_place, truth = grid_place[live], truth[live]
    flat = truth.astype(int)
    seen = np.bincount((flat[:, :-1] * 2 + flat[:, 1:]).ravel(), minlength=4).reshape(2, 2)

    weights, bias, links = np.zeros(len(keys) + 1), -3.0, np.zeros((2, 2))
    speed = [np.zeros_like(weights), 0.0, np.zeros((2, 2))]
    uses = np.maximum(np.bincount(grid_place.ravel(), minlength=len(keys) + 1), 1)
    for _ in range(STEPS):
        weights[-1] = 0
        probability, pairs = marginals(weights[grid_place].sum(2) + bias, links)
        error = truth - probability
        slopes = [np.bincount(grid_place.ravel(), np.repeat(error.ravel(), features.shape[1]), len(keys) + 1) / uses - SHRINK * weights,
                  error.mean() * 20, (seen - pairs) / max(1, seen[1].sum())]
        speed = [0.9 * v + s for v, s in zip(speed, slopes)]
        weights, bias, links = weights + STEP_SIZE * speed[0], bias + STEP_SIZE * speed[1], links + STEP_SIZE * 0.1 * speed[2]
    model = ToxicityModel(keys, weights[:-1], float(bias), links, np.zeros(3))

    x = np.concatenate([_evidence(w.doc, word_probabilities(w, model), w.documents) for _, w in parts])
    for _ in range(50):
        p = _sigmoid(x @ model.score)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        model.score = model.score + np.linalg.solve(curve, x.T @ (labels - p) - 0.1 * model.score)
    return model


def fit_on_labels(docs: DataFrame, labels: DataFrame, documents: tuple[int, int] = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit on at most ``documents`` labelled documents (clean, toxic), chosen by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``toxic``; rows with NULL in either are ignored. The chosen ids
    are that few, so they are broadcast and the documents scanned once.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    order = F.xxhash64("doc_id")
    chosen = [usable.where(F.col("toxic") == c).orderBy(order, "doc_id").limit(documents[c]) for c in (0, 1)]
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", "toxic").toArrow()
    return fit(rows["text"].combine_chunks(), rows["toxic"].to_numpy().astype(np.int64))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score whole texts; one row per input row.

    Returns ``doc`` (struct of all input columns but ``text``), ``score`` from 0 to 1 and ``spans``, the
    start and exclusive end of each tagged word in code points. NULL or empty text has no
    words and gets the score that this stands for.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(packed(docs.drop("text")).alias("doc"), F.col("text").alias("_text"))
    schema = rows.select("doc").schema.simpleString()[:-1] + ",score:double,spans:array<struct<start:int,end:int>>>"
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, sizes, starts, ends = [np.zeros(0)], [np.zeros(1, np.int64)], [], []
            for _, raw, offsets in slices(batch.column(1)):
                words = Words(raw, offsets, lower=True)
                p = word_probabilities(words, shared.value)
                scores.append(_sigmoid(_evidence(words.doc, p, words.documents) @ shared.value.score))
                tagged = p >= TAGGED
                points = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
                base = points[offsets[words.doc[tagged]]]
                starts.append(points[words.start[tagged]] - base)
                ends.append(points[words.end[tagged]] - base)
                sizes.append(np.bincount(words.doc[tagged], minlength=words.documents))
            spans = pa.StructArray.from_arrays([pa.array(np.concatenate(v) if v else [], pa.int32()) for v in (starts, ends)], ["start", "end"])
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), spans)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores)), lists], ["doc", "score", "spans"])

    return rows.mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: a fifth of all ids, by checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a model that never sees the held-out labels."""
    docs = read_corpus(spark, source_dir).select("doc_id", "text")
    labels = read_corpus(spark, source_dir, "labels")
    model = fit_on_labels(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, model).select(
        "doc.doc_id", held_out(F.col("doc.doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
