"""A Merkle manifest of a dataset: one root digest, and for every document the proof that it belongs to it.

Documents are the leaves of a binary tree for each language, and these trees' roots are the leaves of
the last one. Nodes are gathered in aligned blocks. A block keeps each of its levels as one string of hex
digests: fixed-width substrings of a level are hashed to the next one, and the substring beside a node
is its sibling. The roots of the blocks are the nodes of the next, much smaller tier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatsense.llm.storage import stored

#: Columns that a document's digest covers, in this order.
COVERED = ["doc_id", "source", "lang", "n_chars", "text"]
#: Levels of the tree inside a block, and nodes that it begins with.
BLOCK_LEVELS = 8
BLOCK = 1 << BLOCK_LEVELS
#: Hex digits of a SHA-256 digest.
DIGEST = 64


def document_digest(docs: DataFrame) -> Column:
    """Digest of a document; every value is preceded by its length in bytes, NULL is a dash."""
    def value(name: str) -> Column:
        text = docs[name].cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(value, COVERED)), 256)


def _placed(nodes: DataFrame) -> DataFrame:
    """Add ``position`` in the ``tree``, in order of ``item`` and ``digest``, and the ``size`` of the tree.

    Nodes are sorted in ranges over all tasks, so a tree that holds most of them isn't sorted in one.
    """
    order = ["tree", "item", "digest"]
    rows = stored(nodes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()), "sorted-nodes")
    part = F.shiftright("row", 33)
    parts = rows.groupBy(F.col("tree").alias("of"), part.alias("part")).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    in_tree = Window.partitionBy("of")
    upto = F.sum("n").over(in_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, 0))
    parts = parts.select("of", "part", (upto - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(in_tree).alias("size"))
    return (rows.join(parts, (F.col("tree") == F.col("of")) & (part == F.col("part")))
            .select(*order, (F.col("row") + F.col("shift")).alias("position"), "size"))


def _parents(level: Column) -> Column:
    """The next level: each two digests side by side, or the last one alone, are hashed together."""
    nodes = F.sequence(F.lit(0), F.ceil(F.length(level) / (2 * DIGEST)).cast("int") - 1)
    return F.array_join(F.transform(nodes, lambda i: F.sha2(F.substring(level, i * 2 * DIGEST + 1, F.lit(2 * DIGEST)), 256)), "")


def _beside(levels: Column, place: Column) -> Column:
    """For each level but the last, what stands ``before`` and ``after`` the node on the way up; empty if nothing does."""
    def on_level(level: Column, i: Column) -> Column:
        node = F.call_function("shiftright", place, i)
        sibling = F.substring(level, node.bitwiseXOR(F.lit(1)) * DIGEST + 1, F.lit(DIGEST))
        left = node % 2 == 1
        # As bytes, proofs take half the room.
        return F.struct(F.unhex(F.when(left, sibling).otherwise("")).alias("before"), F.unhex(F.when(left, "").otherwise(sibling)).alias("after"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), on_level)


def _proven(nodes: DataFrame) -> DataFrame:
    """``tree``, ``item``, ``digest``, the tree's ``root`` and the ``proof`` of every placed node."""
    top = F.element_at("levels", -1)
    in_order = F.array_sort(F.collect_list(F.struct((F.col("position") % BLOCK).cast("int").alias("place"), "digest", "item")))
    blocks = (nodes.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block"))
              .agg(F.first("size").alias("size"), in_order.alias("nodes")))
    # A block that isn't the whole tree goes up all its levels, even if only one node is left.
    grown = F.aggregate(
        F.sequence(F.lit(1), F.lit(BLOCK_LEVELS)), F.array(F.array_join("nodes.digest", "")),
        lambda levels, _: F.when((F.col("size") > BLOCK) | (F.length(F.element_at(levels, -1)) > DIGEST),
                                 F.concat(levels, F.array(_parents(F.element_at(levels, -1))))).otherwise(levels))
    blocks = stored(blocks.withColumn("levels", grown), "blocks")
    if blocks.where(F.col("size") > BLOCK).isEmpty():
        blocks = blocks.withColumn("root", top).withColumn("above", F.array().cast("array<struct<before:binary,after:binary>>"))
    else:
        roots = blocks.select("tree", F.col("block").alias("position"), F.ceil(F.col("size") / BLOCK).alias("size"),
                              F.col("block").alias("item"), top.alias("digest"))
        above = _proven(roots).select(F.col("tree").alias("of"), F.col("item").alias("nth"), "root", F.col("proof").alias("above"))
        blocks = blocks.join(above, (F.col("tree") == F.col("of")) & (F.col("block") == F.col("nth")))
    return (blocks.select("tree", "levels", "root", "above", F.explode("nodes").alias("node"))
            .select("tree", "node.item", "node.digest", "root", F.concat(_beside(F.col("levels"), F.col("node.place")), "above").alias("proof")))


def manifest(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``leaf`` (the document's digest), ``subroot`` (of its language), ``root`` and ``proof`` of every row.

    ``proof`` lists, from the leaf up to the root, the digests before and after the node at each level. Documents are
    in order of ``doc_id``, NULL first, languages in byte order, NULL first. Rows that share a ``doc_id`` are leaves of
    their own, in order of their digests. Without rows there is no root, and the manifest is empty.
    """
    # NULL must come first and differ from any language.
    tree = F.coalesce(F.concat(F.lit("="), docs["lang"]), F.lit(""))
    leaves = stored(docs.select(tree.alias("tree"), docs["doc_id"].alias("item"), document_digest(docs).alias("digest")), "leaves")
    documents = _proven(_placed(leaves))
    languages = documents.groupBy("tree").agg(F.first("root").alias("digest"))
    top = _proven(_placed(languages.select(F.lit("").alias("tree"), F.col("tree").alias("item"), "digest")))
    top = top.select(F.col("item").alias("of"), F.col("root").alias("whole"), F.col("proof").alias("above"))
    return (documents.join(top, F.col("tree") == F.col("of"))
            .select(F.col("item").alias("doc_id"), F.col("digest").alias("leaf"), F.col("root").alias("subroot"),
                    F.col("whole").alias("root"), F.concat("proof", "above").alias("proof")))


def _text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def proof_digest(proof: Column) -> Column:
    """One digest over all digests of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: _text(F.concat(s["before"], s["after"]))), ""), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(_text(s["before"]), node, _text(s["after"])), 256))


def check_documents(received: DataFrame, published: DataFrame) -> DataFrame:
    """Check documents against a manifest: its columns, ``folded_root`` and ``verified`` for every row received.

    A document that was changed in any covered column leads to another root and isn't verified, nor is one
    that the manifest doesn't list, whose other columns are NULL. Rows that share a ``doc_id`` are matched in order of
    their digests.
    """
    def copy(digest: str) -> Column:
        return F.row_number().over(Window.partitionBy("doc_id").orderBy(digest))

    here = received.select("doc_id", document_digest(received).alias("seen")).withColumn("copy", copy("seen"))
    there = published.withColumn("nth", copy("leaf")).withColumnRenamed("doc_id", "id")
    root = folded(F.col("seen"), F.col("proof"))
    return (here.join(there, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("copy") == F.col("nth")), "left")
            .select("doc_id", "leaf", "subroot", "root", "proof", root.alias("folded_root"))
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))))
