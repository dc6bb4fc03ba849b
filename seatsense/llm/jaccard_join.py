"""Find near duplicates: link documents whose word-shingle sets have a high Jaccard similarity.

Each set is XOR-hashed into a parity sketch: every shingle flips one place of one
block, so two sketches differ in at most as many places as the sets differ in
shingles. Similar sets of sizes a and b differ in at most (a + b) / 7 shingles (for
a similarity of 3/4), which spoils no more blocks than that; by the pigeonhole
principle any one more of a document's blocks, taken in an order common to all,
contain one that its partner has too. Documents are joined on these blocks within
bands of set size. The order puts rare blocks first, so passages that many
documents share don't bring unrelated ones together. Candidates are narrowed by size
and sketch distance, and verified on the sets themselves.

Groups of near copies never become all pairs: of documents with equal sets only the
first is compared with others. Each of these is first compared with the closest of the
first ones in its blocks, then with one random neighbour per block for as long as that
links many. Only members of components that are still apart are then all compared with
each other, most of them in a single one of the blocks they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatsense.llm.batches import Words, mixed, repeated, slices
from seatsense.llm.components import components
from seatsense.llm.storage import read_corpus, ship_package, stored
from seatsense.llm.tables import summed_table, table_chunks

SHINGLE_WORDS = 5
#: Cells of the table of block frequencies; its size doesn't depend on the data.
CELLS = 1 << 20
#: 64-bit words of the sketch that narrows candidates, for sets of up to 32 shingles a word; larger sets have longer ones.
SKETCH = 32
#: Words that sketches are folded into while all members of a block are compared.
FOLDED = 8
#: Sets from this size on are sketched in blocks; in smaller ones each shingle is a block of its own.
BLOCKED = 64
#: Up to so many rows of ids, or of folded sketches (16 and 90 MB) are broadcast; more are joined by shuffle.
BROADCAST_IDS = 1_000_000
#: A pair meets in one shared block only, if one of so many blocks drawn for each document is the same for both.
DRAWN = 8
#: Rounds of random neighbours go on while one links more than this share of what the first did.
MANY = 0.1


def shingle_sets(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document and hash of every distinct shingle, in text order, and the set sizes."""
    words = Words(raw, offsets, lower=True)
    first, shingle = words.windows(SHINGLE_WORDS)
    doc = words.doc[first]
    counts = words.counts()
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    begin = np.searchsorted(words.doc, short)
    whole = np.zeros(len(short), np.uint64)
    for i in range(SHINGLE_WORDS - 1):
        there = counts[short] > i
        whole[there] = mixed(whole[there] * np.uint64(31) + words.hash[begin[there] + i])
    doc, shingle = np.r_[doc, short], np.r_[shingle, whole]
    order = np.argsort(doc, kind="stable")
    doc, shingle = doc[order], shingle[order]
    _, later = repeated(shingle ^ mixed(doc.astype(np.uint64)))
    doc, shingle = doc[~later], shingle[~later]
    return doc, shingle, np.bincount(doc, minlength=len(offsets) - 1)


def set_sketches(doc: np.ndarray, shingle: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parity sketches of all sets, end to end, and the words in each: a power of two with two bits or more a shingle."""
    width = np.maximum(SKETCH, 1 << np.ceil(np.log2(np.maximum(sizes, 32) / 32)).astype(np.int64))
    sketch = np.zeros(int(width.sum()), np.uint64)
    word = (shingle & (width[doc] - 1).astype(np.uint64)).astype(np.int64)
    np.bitwise_xor.at(sketch, (np.cumsum(width) - width)[doc] + word, np.uint64(1) << (shingle >> np.uint64(58)))
    return sketch, width


def places_apart(a: Column, b: Column) -> Column:
    """In how many places the sketches of two sets of similar size differ; one twice as long is folded first."""
    short = F.least(F.size(a), F.size(b))

    def word(sketch: Column, i: Column) -> Column:
        return F.get(sketch, i).bitwiseXOR(F.when(F.size(sketch) > short, F.get(sketch, i + short)).otherwise(F.lit(0)))

    usual = sum((F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(SKETCH)), F.lit(0))
    any_length = F.aggregate(F.sequence(F.lit(0), short - 1), F.lit(0), lambda n, i: n + F.bit_count(word(a, i).bitwiseXOR(word(b, i))))
    return F.when(F.greatest(F.size(a), F.size(b)) == SKETCH, usual).otherwise(any_length)


def block_keys(doc: np.ndarray, shingle: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document and content hash of all sketch blocks that aren't empty, once for each role in the size bands.

    Band k holds sets of 4**k up to 4**(k+1) shingles. A set also enters the next band if a partner
    may lie there. With each role comes how many shingles a partner may differ in, by document.
    """
    band = np.floor(np.log2(np.maximum(sizes, 1)) / 2 + 1e-9).astype(np.int64)
    top = 4 ** (band + 1)
    own = (sizes + np.minimum(top - 1, sizes * 4 // 3)) // 7
    for step, differ in ((0, own), (1, sizes // 3)):
        there = (sizes > 0) & ((step == 0) | (sizes * 4 >= top * 3))
        chosen = there[doc]
        d, s = doc[chosen], shingle[chosen]
        low = 4 ** (band + step)
        blocked = (low >= BLOCKED)[d]
        parts = [(d[~blocked], mixed(s[~blocked] + (band + step)[d[~blocked]].astype(np.uint64)))]
        d, s = d[blocked], s[blocked]
        width = np.where(there & (low >= BLOCKED), 2 * low, 0)
        base = np.cumsum(width) - width
        content = np.zeros(int(width.sum()), np.uint64)
        if len(d):
            np.bitwise_xor.at(content, base[d] + (s % width[d].astype(np.uint64)).astype(np.int64), mixed(s))
        full = np.flatnonzero(content)
        d = np.repeat(np.arange(len(sizes)), width)[full]
        parts.append((d, mixed(content[full] + (band + step)[d].astype(np.uint64))))
        yield *(np.concatenate(x) for x in zip(*parts)), differ


def rarest_blocks(doc: np.ndarray, key: np.ndarray, differ: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """Places of each document's ``differ + 1`` rarest blocks, ties at the end included."""
    often = np.minimum(frequency[key % np.uint64(CELLS)], (1 << 23) - 1).astype(np.uint64)
    rank = (doc.astype(np.uint64) << np.uint64(43)) | (often << np.uint64(20)) | (key >> np.uint64(44))
    order = np.argsort(rank)
    ranked, of = rank[order], doc[order]
    starts = np.searchsorted(of, np.arange(len(differ)))
    ends = np.searchsorted(of, np.arange(len(differ)), "right")
    last = np.minimum(starts + differ, ends - 1)
    return order[ranked <= np.where(ends > starts, ranked[np.minimum(last, len(ranked) - 1)], 0)[of]] if len(order) else order


def _summaries(rows: DataFrame) -> DataFrame:
    """One row per document (size, two hashes and the short sketch of its set) and, per task, block counts in chunks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.uint32)
        for batch in batches:
            found = []
            for _, raw, offsets in slices(batch.column(1)):
                doc, shingle, sizes = shingle_sets(raw, offsets)
                for _, key, _ in block_keys(doc, shingle, sizes):
                    np.add.at(counts, (key % np.uint64(CELLS)).astype(np.int64), np.uint32(1))
                sums = np.zeros((2, len(sizes)), np.uint64)
                np.add.at(sums[0], doc, mixed(shingle))
                np.add.at(sums[1], doc, mixed(shingle + np.uint64(1)))
                sketch, width = set_sketches(doc, shingle, sizes)
                found.append((sizes, sums[0].view(np.int64), sums[1].view(np.int64), sketch.view(np.int64), width))
            if not found:
                continue
            sizes, h1, h2, sketch, width = (np.concatenate(x) for x in zip(*found))
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(width)], pa.int32()), pa.array(sketch))
            none = len(sizes)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(h1), pa.array(h2), lists,
                                              pa.nulls(none, pa.int32()), pa.nulls(none, pa.binary())], names)
        used, parts = table_chunks(counts)
        none = len(used)
        yield pa.RecordBatch.from_arrays([
            pa.nulls(none, pa.int64()), *[pa.nulls(none, pa.int64())] * 3, pa.nulls(none, pa.list_(pa.int64())),
            used, parts], names)

    names = ["id", "n", "h1", "h2", "sketch", "chunk", "counts"]
    return rows.mapInArrow(run, "id long, n long, h1 long, h2 long, sketch array<long>, chunk int, counts binary")


def _block_rows(rows: DataFrame, frequency: np.ndarray) -> DataFrame:
    """``id`` and ``block`` for the rarest blocks of every document."""
    shared = rows.sparkSession.sparkContext.broadcast(frequency)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, raw, offsets in slices(batch.column(1)):
                for doc, key, differ in block_keys(*shingle_sets(raw, offsets)):
                    chosen = rarest_blocks(doc, key, differ, shared.value)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[first + doc[chosen]], pa.int64()),
                                                      pa.array(key[chosen].view(np.int64))], ["id", "block"])

    return rows.mapInArrow(run, "id long, block long")


def common_shingles(left: pa.Array, right: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Set sizes of both texts of each row, and the size of their intersection."""
    keys, sizes = [], []
    for texts in (left, right):
        size = np.zeros(len(texts), np.int64)
        for first, raw, offsets in slices(texts):
            doc, shingle, n = shingle_sets(raw, offsets)
            size[first:first + len(n)] = n
            keys.append((first + doc, shingle))
        sizes.append(size)
    row, shingle = (np.concatenate(x) for x in zip(*keys))
    _, later = repeated(shingle ^ mixed(row.astype(np.uint64)))
    return *sizes, np.bincount(row[later], minlength=len(left))


def _similar_texts(pairs: DataFrame) -> DataFrame:
    """Those rows of ``a``, ``b``, ``text_a``, ``text_b`` whose shingle sets are similar, as ``a`` and ``b``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                a, b, common = common_shingles(part.column(2), part.column(3))
                yield part.select([0, 1]).filter(pa.array(_similar(common, a, b)))

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _similar(common, a, b):
    """Whether the Jaccard similarity is at least 0.75, for columns and arrays alike."""
    return 100 * common >= 75 * (a + b - common)


def _verified(pairs: DataFrame, rows: DataFrame, about: DataFrame, first_only: bool = False) -> DataFrame:
    """Those of the candidate pairs (``a``, ``b``) whose sets are similar; with ``first_only`` only the closest candidate for each ``b``.

    Equal sets are known from their hashes. Pairs too different in size or sketch are dropped, and
    only for what is left are the texts brought together.
    """
    side = {x: about.select(*[F.col(c).alias(f"{c}_{x}") for c in about.columns]) for x in "ab"}
    known = pairs.join(side["a"], F.col("a") == F.col("id_a")).join(side["b"], F.col("b") == F.col("id_b"))
    equal = (F.col("n_a") == F.col("n_b")) & (F.col("h1_a") == F.col("h1_b")) & (F.col("h2_a") == F.col("h2_b"))
    apart = places_apart(F.col("sketch_a"), F.col("sketch_b"))
    possible = _similar(F.least("n_a", "n_b"), F.col("n_a"), F.col("n_b")) & (7 * apart <= F.col("n_a") + F.col("n_b"))
    known = known.where(equal | possible).select("a", "b", equal.alias("equal"), *[apart.alias("apart")] * first_only)
    if first_only:
        known = known.groupBy("b").agg(F.min(F.struct(~F.col("equal"), "apart", "a", "equal")).alias("best")).select("best.a", "b", "best.equal")
    known = stored(known.distinct(), "candidates")
    open_pairs = known.where(~F.col("equal")).select("a", "b")
    ids = stored(open_pairs.select(F.col("a").alias("wanted")).union(open_pairs.select("b")).distinct(), "candidate-ids")
    texts = rows.join(_broadcast_if_small(ids), F.col("id") == F.col("wanted"), "left_semi")
    one, other = (texts.select(F.col("id").alias(f"id_{x}"), F.col("text").alias(f"text_{x}")) for x in "ab")
    checked = _similar_texts(open_pairs.join(one, F.col("a") == F.col("id_a")).join(other, F.col("b") == F.col("id_b")))
    return stored(known.where("equal").select("a", "b").union(checked), "links")


def _broadcast_if_small(ids: DataFrame) -> DataFrame:
    """A stored table with one row per document, marked for broadcast only if it has few rows."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _blocks_apart(blocks: DataFrame, links: DataFrame, seed: int) -> DataFrame:
    """Blocks whose documents ``links`` leaves in several components; the others have nothing left to find.

    ``near`` is the document before this one in an order of the block that ``seed`` and the block
    shuffle, or NULL if both are in one component.
    """
    groups = stored(components(links).withColumnRenamed("id", "member"), "groups")
    in_block = Window.partitionBy("block")
    shuffled = in_block.orderBy(F.xxhash64("id", "block", F.lit(seed)))
    placed = (blocks.select("block", "id").join(_broadcast_if_small(groups), F.col("id") == F.col("member"), "left")
              .select("block", "id", F.coalesce("component", "id").alias("component")))
    placed = placed.select("*", F.lag(F.struct("id", "component")).over(shuffled).alias("before"),
                           F.min("component").over(in_block).alias("lo"), F.max("component").over(in_block).alias("hi"))
    near = F.when(F.col("before.component") != F.col("component"), F.col("before.id"))
    return stored(placed.where(F.col("lo") < F.col("hi")).select("block", "id", "component", near.alias("near")), "blocks-apart")


def _equal_sets(about: DataFrame) -> DataFrame:
    """``b``: every document that isn't empty, ``a``: the first one with the same set; one row for each text of ``b``."""
    sets = about.where(F.col("n") > 0).select("id", "n", "h1", "h2")
    first = sets.groupBy("n", "h1", "h2").agg(F.min("id").alias("a"))
    return stored(sets.join(first, ["n", "h1", "h2"]).select("a", F.col("id").alias("b")), "equal-sets")


def _pairs_apart(blocks: DataFrame, about: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of similar size and sketch that share a block but not the component.

    Similar documents share many blocks. For each document ``DRAWN`` of its blocks are drawn by hashes that are the same for
    all. The first draw that two documents have in common is a block of both, and they are paired in no other.
    Those without a common draw are paired in every block they share.
    """
    of_id = Window.partitionBy("id")
    drawn = [F.min(F.struct(F.xxhash64("block", F.lit(k)), "block")).over(of_id)["block"].alias(f"d{k}") for k in range(DRAWN)]
    # Folded sketches still differ in no more places than the sets do.
    folded = [F.aggregate(F.filter("sketch", lambda _, i: i % FOLDED == k), F.lit(0).cast("long"), Column.bitwiseXOR).alias(f"s{k}")
              for k in range(FOLDED)]
    short = _broadcast_if_small(about.select(F.col("id").alias("of"), "n", *folded))
    members = blocks.select("block", "id", "component", *drawn).join(short, F.col("id") == F.col("of")).drop("of")
    x, y = (members.select([F.col(c).alias(f"{c}_{side}") for c in members.columns]) for side in "ab")
    meet = F.coalesce(*[F.when(F.col(f"d{k}_a") == F.col(f"d{k}_b"), F.col(f"d{k}_a")) for k in range(DRAWN)], F.col("block_a"))
    differ = sum(F.bit_count(F.col(f"s{k}_a").bitwiseXOR(F.col(f"s{k}_b"))) for k in range(FOLDED))
    pairs = x.join(y, (F.col("block_a") == F.col("block_b")) & (F.col("component_a") < F.col("component_b")) & (F.col("block_a") == meet)
                   & _similar(F.least("n_a", "n_b"), F.col("n_a"), F.col("n_b")) & (7 * differ <= F.col("n_a") + F.col("n_b")))
    return pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``id``, ``n`` (size of the shingle set) and ``component`` for every row of ``docs``.

    Shingles are runs of five words with A-Z lowered; a shorter text is one shingle, an empty or NULL
    one has none and is linked with nothing. Documents link at a Jaccard similarity of at
    least 0.75; ``component`` is the least ``doc_id`` reachable by links. Rows that
    share a ``doc_id`` are one document with several texts; a NULL ``doc_id`` is linked with nothing.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    found = stored(_summaries(rows), "set-summaries")
    about = found.where(F.col("chunk").isNull()).drop("chunk", "counts")
    frequency = summed_table(found.where(F.col("chunk").isNotNull()).select("chunk", "counts"), CELLS)
    rows = rows.where(F.col("id").isNotNull())
    in_block = Window.partitionBy("block")
    blocks = stored(_block_rows(rows, frequency).withColumn("least", F.min("id").over(in_block)).withColumn("most", F.max("id").over(in_block))
                    .where(F.col("least") < F.col("most")).drop("most"), "shared-blocks")
    sharing = blocks.select(F.col("id").alias("shares")).distinct()
    about_known = stored(about.join(sharing, F.col("id") == F.col("shares"), "left_semi"), "sharing-summaries")
    equal = _equal_sets(about_known)
    copies = stored(equal.groupBy(F.col("b").alias("copy")).agg(F.max("a").alias("a")).where(F.col("a") < F.col("copy")).select("copy"), "copies")
    blocks = blocks.join(_broadcast_if_small(copies), F.col("id") == F.col("copy"), "left_anti")
    first = _verified(blocks.where(F.col("id") != F.col("least")).select(F.col("least").alias("a"), F.col("id").alias("b")).distinct(),
                      rows, about_known, first_only=True)
    new = links = equal.where(F.col("a") < F.col("b")).union(first)
    rounds, enough = 0, links.count() * MANY
    while rounds == 0 or new.count() > enough:
        rounds += 1
        blocks = _blocks_apart(blocks, links, rounds)
        new = _verified(blocks.where("near IS NOT NULL").select(F.col("near").alias("a"), F.col("id").alias("b")).distinct(),
                        rows, about_known)
        links = links.union(new)
    blocks = _blocks_apart(blocks, links, 0)
    links = links.union(_verified(_pairs_apart(blocks, about_known).distinct(), rows, about_known))
    groups = components(links).withColumnRenamed("id", "member")
    return (about.join(groups, F.col("id") == F.col("member"), "left")
            .select("id", "n", F.coalesce("component", "id").alias("component")))


def near_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: size of its shingle set and its component of near duplicates."""
    found = near_duplicates(read_corpus(spark, source_dir).select("doc_id", "text"))
    return found.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates of an earlier one: the least ``doc_id`` of each component stays."""
    found = near_duplicates(docs.select("doc_id", "text"))
    extra = found.where(F.col("component") != F.col("id")).select(F.col("id").alias("extra")).distinct()
    extra = stored(extra, "near-copies")
    return docs.join(extra, docs["doc_id"] == extra["extra"], "left_anti")
