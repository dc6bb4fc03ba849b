"""Fingerprint documents so that two versions tell how much of them differs.

A fingerprint is an invertible Bloom lookup table: the hash of every paragraph is
added into three of its cells, each of which keeps a count and two XOR sums.
Subtracting the tables of two versions cancels the paragraphs they share. Cells left
with a single paragraph reveal it, removing it clears further cells, and so
on until all differing paragraphs are recovered. Tables too small for the
difference fail visibly and are tried again larger. Long documents are compared
in sections by paragraph hash, so the work grows with their length only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatsense.llm.columns import text_or_empty
from seatsense.llm.storage import read_corpus, stored

#: Cells in each of a table's three rows: of the fingerprint, then of each further attempt.
WIDTHS = (8, 32, 128)
#: Paragraphs of both versions together for which one more section is made.
SECTION = 16


def let(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), then)[0]


def paragraphs(text: Column) -> Column:
    """Hashes of a text's different paragraphs (lines); an empty text has one empty paragraph."""
    return F.array_distinct(F.transform(F.split(text, "\n", -1), lambda p: F.xxhash64(p)))


def _placed(digest: Column, sign: Column, width: int) -> Column:
    """A signed digest with its check value and its three cells."""
    places = [F.pmod(F.shiftrightunsigned(digest, 8 + 16 * row), F.lit(width)) + row * width for row in range(3)]
    return F.struct(digest.alias("key"), F.xxhash64(digest).alias("check"), sign.cast("long").alias("n"),
                    *[p.cast("int").alias(f"p{row}") for row, p in enumerate(places)])


def _touches(entry: Column, cell: Column) -> Column:
    return (entry["p0"] == cell) | (entry["p1"] == cell) | (entry["p2"] == cell)


def _added(cell: Column, entry: Column) -> Column:
    return F.struct((cell["n"] + entry["n"]).alias("n"), cell["key"].bitwiseXOR(entry["key"]).alias("key"),
                    cell["check"].bitwiseXOR(entry["check"]).alias("check"))


def table(signed: Column, width: int) -> Column:
    """The lookup table of an array of ``struct<key, n>``: paragraph hashes, each with a count of 1 or -1."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("check"))
    return let(F.transform(signed, lambda x: _placed(x["key"], x["n"], width)), lambda entries: F.transform(
        F.sequence(F.lit(0), F.lit(3 * width - 1)),
        lambda cell: F.aggregate(entries, zero, lambda a, x: F.when(_touches(x, cell), _added(a, x)).otherwise(a))))


def peeled(cells: Column, width: int) -> Column:
    """How many paragraphs a subtracted table holds; NULL if they can't all be recovered."""
    def step(state: Column, _: Column) -> Column:
        pure = F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (c["check"] == F.xxhash64(c["key"])))
        return let(F.get(pure, F.lit(0)), lambda c: F.when(c.isNull(), state).otherwise(
            let(_placed(c["key"], -c["n"], width), lambda entry: F.struct(
                F.transform(state["cells"], lambda x, i: F.when(_touches(entry, i), _added(x, entry)).otherwise(x)).alias("cells"),
                (state["found"] + 1).alias("found")))))

    start = F.struct(cells.alias("cells"), F.lit(0).alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(3 * width)), start, step, lambda state: F.when(
        F.forall(state["cells"], lambda c: (c["n"] == 0) & (c["key"] == 0)), state["found"]))


def differences(signed: Column) -> Column:
    """Number of paragraphs in one version only, from ever larger tables until one gives them all.

    Beyond the largest table the paragraphs are counted directly.
    """
    def only(n: int) -> Column:
        return F.transform(F.filter(signed, lambda x: x["n"] == n), lambda x: x["key"])

    exact = F.size(F.array_except(only(1), only(-1))) + F.size(F.array_except(only(-1), only(1)))
    return F.coalesce(*[peeled(table(signed, width), width) for width in WIDTHS], exact)


def _signed(digests: Column, n: int) -> Column:
    return F.transform(digests, lambda d: F.struct(d.alias("key"), F.lit(n).alias("n")))


def fingerprint(digests: Column) -> Column:
    """The smallest table as text: count, hash sum and check sum of each cell in hexadecimal."""
    return F.array_join(F.transform(table(_signed(digests, 1), WIDTHS[0]), lambda c: F.concat_ws(
        ".", F.hex(c["n"]), F.hex(c["key"]), F.hex(c["check"]))), " ")


def likeness(rows: DataFrame, key: str, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Share of common paragraphs between pairs of versions; ``key`` and one column for each pair.

    ``pairs`` maps a result column to two columns of paragraph hashes. ``key`` identifies a row.
    """
    listed = F.array(*[F.struct(F.lit(name).alias("pair"), (F.size(a) + F.size(b)).alias("total"),
                                F.concat(_signed(F.col(a), 1), _signed(F.col(b), -1)).alias("signed"))
                       for name, (a, b) in pairs.items()])
    each = rows.select(key, F.explode(listed).alias("p")).select(key, "p.pair", "p.total", F.explode("p.signed").alias("x"))
    section = F.pmod(F.col("x.key"), F.ceil(F.col("total") / SECTION))
    sections = each.groupBy(key, "pair", "total", section.alias("section")).agg(F.collect_list("x").alias("signed"))
    counted = sections.select(key, "pair", "total", differences(F.col("signed")).alias("differ"))
    share = (F.col("total") - F.sum("differ")) / (F.col("total") + F.sum("differ"))
    per_pair = counted.groupBy(key, "pair", "total").agg(share.alias("share"))
    return per_pair.groupBy(key).agg(*[F.max(F.when(F.col("pair") == name, F.col("share"))).alias(name) for name in pairs])


def next_documents(docs: DataFrame) -> DataFrame:
    """Each ``doc_id`` with the next lower one, the lowest with the highest: ``doc_id``, ``next_id``, ``n_chars``.

    Ids are range-partitioned; a window finds the next id within each partition, and the
    partitions' first ids, one row each, link their ends.
    """
    ids = docs.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(F.length(text_or_empty(F.col("text")))).alias("n_chars"))
    ids = stored(ids.repartitionByRange(F.desc("doc_id")).withColumn("part", F.spark_partition_id()), "document-order")
    firsts = ids.groupBy("part").agg(F.max("doc_id").alias("first_id"))
    order = Window.orderBy("part")
    follows = firsts.select(F.col("part").alias("of_part"), F.coalesce(
        F.lead("first_id").over(order), F.max("first_id").over(Window.partitionBy())).alias("after"))
    follows = stored(follows, "document-order-ends")
    inside = F.lead("doc_id").over(Window.partitionBy("part").orderBy(F.desc("doc_id")))
    return (ids.withColumn("inside", inside).join(follows, F.col("part") == F.col("of_part"))
            .select("doc_id", F.coalesce("inside", "after").alias("next_id"), "n_chars"))


def fingerprint_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare both, and it with the next document."""
    return compare_with_edits(read_corpus(spark, source_dir))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and its edited version, with their likeness; one row per ``doc_id`` and text.

    The edited version has the last half of the code points replaced by as many of the
    next document, in descending order of ``doc_id``. NULL text is empty. Of several rows with one
    ``doc_id`` the least text serves as the next document; rows without ``doc_id`` have no next
    document, so their edited version is just cut and ``near_next`` is NULL.
    """
    every = docs.select("doc_id", text_or_empty(docs["text"]).alias("text"))
    # Both uses of the texts below read the same shuffled copy, as long as they are filtered alike.
    rows = every.where(F.col("doc_id").isNotNull())
    links = next_documents(rows).select(F.col("next_id").alias("donor"), F.col("doc_id").alias("for_id"),
                                        F.floor(F.col("n_chars") / 2).cast("int").alias("need"))
    donors = (rows.join(links, F.col("doc_id") == F.col("donor"))
              .select("for_id", F.struct(F.substring("text", F.lit(1), F.col("need")).alias("piece"),
                                         paragraphs(F.col("text")).alias("digests")).alias("next"))
              .groupBy("for_id").agg(F.min("next").alias("next")))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")),
                      F.coalesce(F.substring("next.piece", F.lit(1), half), F.lit("")))
    alone = every.where(F.col("doc_id").isNull()).withColumn("next", F.lit(None).cast(donors.schema["next"].dataType))
    versions = (rows.join(donors, F.col("doc_id") == F.col("for_id")).drop("for_id").unionByName(alone)
                .withColumn("n_chars", F.length("text").cast("long")).withColumn("edited", edited)
                .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), paragraphs(F.col("text")).alias("own"),
                        paragraphs(F.col("edited")).alias("changed"), F.col("next.digests").alias("following")))
    versions = stored(versions.withColumn("row", F.monotonically_increasing_id()), "paragraph-hashes")
    near = likeness(versions, "row", {"near_edited": ("own", "changed"), "near_next": ("own", "following")})
    return versions.join(near, "row").select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("changed")).alias("edited_fingerprint"), "near_edited", "near_next")
