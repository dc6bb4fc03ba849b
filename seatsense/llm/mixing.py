"""Mix sources to target weights: how often each document goes into a training mix.

Sources get targets by weight, capped at a few repeats of what they hold. The
mix is cut into blocks of equal token count; Sainte-Lague apportionment (seats
go to the highest quotients ``votes / (2 * seats + 1)``) gives every source,
and within it every shard, a whole number of blocks. Each shard then fills its
quota from its documents in a seeded order. Shards hold a bounded number of
documents, so no source, however large, is ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatsense.llm.columns import word_count
from seatsense.llm.storage import packed, read_corpus, stored

BLOCK_WORDS = 16
SHARD_DOCUMENTS = 5_000


def source_targets(sources: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Add ``target`` to one row per source with columns ``source``, ``size``, ``weight``.

    The targets share the sum of all sizes by weight. No target exceeds
    ``max_repeats`` times its source's size; the excess is shared again by
    weight among the others. In order of ``cap / weight`` the capped sources come
    first, so running sums give the common level ``target / weight`` of the rest.
    """
    cap = F.col("size") * max_repeats
    by_cap = Window.orderBy((cap / F.col("weight")), "source")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    after = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    total = F.sum("size").over(every)
    level = (total - F.coalesce(F.sum(cap).over(before), F.lit(0))) / F.sum("weight").over(after)
    common = F.max(F.when(cap / F.col("weight") >= F.col("_level"), F.col("_level"))).over(every)
    return (sources.withColumn("_level", level).withColumn("_common", common)
            .withColumn("target", F.least(cap.cast("double"), F.coalesce(F.col("_common") * F.col("weight"), cap)))
            .drop("_level", "_common"))


def highest_quotients(units: DataFrame, group: str, unit: str, votes: str, seats: str, name: str) -> DataFrame:
    """Sainte-Lague seats for every unit of each group, as whole numbers in column ``name``.

    ``seats`` is the number of seats of the group, repeated on its rows. Most
    seats are certain from dividing the votes once: rounding with slightly fewer
    seats than there are never gives a unit too many. Only the few left, at most
    one for each unit of the group, are given out by comparing quotients; ties
    go to the smaller unit.
    """
    in_group = Window.partitionBy(group)
    spare = F.col(seats) - F.count(F.lit(1)).over(in_group) / 2
    share = F.try_divide(F.col(votes), F.sum(votes).over(in_group))
    sure = F.coalesce(F.floor(share * F.greatest(spare, F.lit(0.0)) + F.lit(0.5)), F.lit(0))
    rows = units.withColumn("_sure", F.when(spare > 0, sure).otherwise(0).cast("long"))
    rows = rows.withColumn("_left", F.col(seats) - F.sum("_sure").over(in_group))
    rows = rows.withColumn("_next", F.col(votes) / (2 * F.col("_sure") + 1))
    order = in_group.orderBy(F.desc("_next"), unit)
    rows = rows.withColumn("_rank", F.row_number().over(order))
    rows = rows.withColumn("_bar", F.max(F.when(F.col("_rank") == F.col("_left"), F.col("_next"))).over(in_group))
    over = F.floor((F.try_divide(F.col(votes), F.col("_bar")) + 1) / 2 + F.lit(1e-9)) - F.col("_sure")
    claims = (rows.where((F.col("_bar") > 0) & (over > 0))
              .select(group, unit, "_left", F.col(votes).alias("_votes"),
                      F.explode(F.sequence(F.col("_sure"), F.col("_sure") + over - 1)).alias("_seat"))
              .withColumn("_place", F.row_number().over(
                  in_group.orderBy(F.desc(F.col("_votes") / (2 * F.col("_seat") + 1)), unit)))
              .where(F.col("_place") <= F.col("_left"))
              .groupBy(F.col(group).alias("_g"), F.col(unit).alias("_u")).agg(F.count(F.lit(1)).alias("_extra")))
    return (rows.join(claims, F.col(group).eqNullSafe(F.col("_g")) & F.col(unit).eqNullSafe(F.col("_u")), "left")
            .withColumn(name, F.col("_sure") + F.coalesce(F.col("_extra"), F.lit(0)))
            .select(*units.columns, name))


def cycled_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Add ``weight``: the given weights in turn, by source name, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.array(*map(F.lit, weights))[place % len(weights)])


def mix_sources(docs: DataFrame, size: Column, seed: int = 17, max_repeats: int = 3, keep_rows: bool = False) -> DataFrame:
    """How many words of each document the mix takes; one row per input row.

    ``docs`` has ``doc_id`` and ``source``; ``size`` counts a document's words.
    Returns ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``, and with
    ``keep_rows`` the struct ``doc`` of all input columns. ``taken`` counts
    repeats: a shard's quota goes round its documents in seeded order and may
    end inside one. A NULL source is a source of its own. Documents without
    words take part with size 0. The same rows and seed give the same mix.
    """
    sizes = docs.select("doc_id", "source", size.alias("size"), *([packed(docs).alias("doc")] if keep_rows else []))
    if not keep_rows:
        sizes = stored(sizes, "document-sizes")
    sources = cycled_weights(sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("documents")))
    sources = source_targets(sources, max_repeats).withColumn("all", F.lit(0))
    total = F.sum("size").over(Window.partitionBy("all"))
    sources = sources.withColumn("blocks", F.round(total / BLOCK_WORDS).cast("long"))
    sources = highest_quotients(sources, "all", "source", "target", "blocks", "source_blocks")
    sources = stored(sources.select(F.col("source").alias("of_source"), F.col("size").alias("source_size"), "target", "source_blocks",
                                    F.ceil(F.col("documents") / SHARD_DOCUMENTS).alias("shards")), "source-quotas")
    ticket = F.xxhash64(F.lit(seed), "doc_id", "size")
    dealt = (sizes.join(sources, F.col("source").eqNullSafe(F.col("of_source")), "left")
             .withColumn("ticket", ticket)
             .withColumn("shard", F.concat_ws("/", F.coalesce(F.hex("source"), F.lit("-")), F.pmod("ticket", "shards"))))
    shards = dealt.groupBy("of_source", "shard", "source_blocks").agg(F.sum("size").alias("shard_size"))
    quotas = highest_quotients(shards, "of_source", "shard", "shard_size", "source_blocks", "blocks")
    quotas = stored(quotas.select(F.col("shard").alias("of_shard"), "shard_size",
                                  F.least(F.col("blocks") * BLOCK_WORDS, F.col("shard_size") * max_repeats).alias("quota")), "shard-quotas")
    before = F.sum("size").over(Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(seed + 1), "ticket"), "doc_id", "size")
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    rounds = F.coalesce(F.floor(F.try_divide(F.col("quota"), F.col("shard_size"))), F.lit(0))
    rest = F.col("quota") - F.col("rounds") * F.col("shard_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    return (dealt.join(quotas, F.col("shard") == F.col("of_shard"))
            .withColumn("rounds", rounds).withColumn("before", before)
            .select("doc_id", "size", "source_size", "target", (F.col("rounds") * F.col("size") + part).cast("long").alias("taken"),
                    *(["doc"] if keep_rows else [])))


def mixed_documents(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The mix itself: whole documents, repeated as often as it takes them.

    A document whose last share is at least half of it counts as taken once
    more; documents without words never are. Columns are those of the input.
    """
    mix = mix_sources(docs, word_count(docs["text"]), seed, keep_rows=True)
    copies = F.round(F.try_divide(F.col("taken"), F.col("size"))).cast("int")
    return (mix.where(copies >= 1).select("doc", F.explode(F.sequence(F.lit(1), copies)).alias("copy"))
            .select("doc.*"))


def mixing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its words, its source's size and target, and the words the mix takes."""
    docs = read_corpus(spark, source_dir).select("doc_id", "source", "text")
    return mix_sources(docs, word_count(docs["text"]))
