"""Venues with a comparable demand over weekdays and times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatsense.functions.calendar import weekday_index
from seatsense.operators.demand import demand_by
from seatsense.session import materialize


def venue_comparables(slots: DataFrame, min_similarity: float = 0.0) -> DataFrame:
    """For each venue all venues whose demand profile has a cosine similarity above ``min_similarity``.

    A profile holds the preference score of every weekday and slot time. Returns ``venue_id``,
    ``comparable_venue_id``, ``rank`` (most similar first, ties to the smaller id) and ``similarity``, rounded to six decimals.
    There is no limit per venue: with the threshold at 0 the result grows with the square of the number of venues.

    Venues meet on the cells that both profiles have. Each profile leaves the cells that most venues share
    out of this index, as long as those alone are too short a vector to reach the threshold; only pairs
    that may still reach it get the rest of their product. With the threshold at 0 nothing is left out.
    """
    keyed = slots.select("*", weekday_index(F.col("reservation_date")).alias("dow"))
    keyed = keyed.where(F.col("dow").isNotNull() & F.col("reservation_time").isNotNull())
    # Scores have one decimal, so their tenths are exact integers, and so are all products.
    tenths = F.round(F.col("preference_score") * 10).cast("long")
    scores = materialize(demand_by(keyed, ["venue_id", "dow", "reservation_time"])
                         .select("venue_id", F.struct("dow", "reservation_time").alias("cell"), tenths.alias("score")).where("score != 0"))
    spread = scores.groupBy("cell").agg(F.count(F.lit(1)).alias("venues"))
    venue = Window.partitionBy("venue_id")
    common_first = venue.orderBy(F.col("venues").desc(), "cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    square = F.col("score") * F.col("score")
    cells = scores.join(spread, "cell").select("venue_id", "cell", "score", F.sum(square).over(venue).alias("length2"),
                                               F.sum(square).over(common_first).alias("upto2"))
    left_out = F.col("upto2") < F.lit(float(min_similarity) ** 2) * F.col("length2")
    cells = materialize(cells.withColumn("left_out", left_out)
                        .withColumn("left_out2", F.coalesce(F.sum(F.when(F.col("left_out"), square)).over(venue), F.lit(0))))

    a = cells.select(F.col("venue_id").alias("a"), "cell", F.col("score").alias("score_a"), F.col("length2").alias("length2_a"),
                     "left_out", "left_out2")
    b = cells.select(F.col("venue_id").alias("b"), "cell", F.col("score").alias("score_b"), F.col("length2").alias("length2_b"))
    product = F.sum(F.col("score_a") * F.col("score_b"))
    pairs = (a.where(~F.col("left_out")).join(b, "cell").where(F.col("a") < F.col("b"))
             .groupBy("a", "b", "length2_a", "length2_b", "left_out2").agg(product.alias("product")))
    lengths = F.sqrt("length2_a") * F.sqrt("length2_b")
    most = F.col("product") + F.sqrt("left_out2") * F.sqrt("length2_b")
    pairs = pairs.where(most >= F.lit(float(min_similarity)) * lengths)
    rest = (pairs.select("a", "b").join(a.where("left_out").select("a", "cell", "score_a"), "a").join(b.select("b", "cell", "score_b"), ["b", "cell"])
            .groupBy("a", "b").agg(product.alias("rest")))
    similarity = F.round((F.col("product") + F.coalesce("rest", F.lit(0))) / lengths, 6)
    similar = pairs.join(rest, ["a", "b"], "left").select("a", "b", similarity.alias("similarity")).where(F.col("similarity") > min_similarity)
    both = similar.select(F.explode(F.array(F.struct(F.col("a").alias("venue_id"), F.col("b").alias("comparable_venue_id")),
                                            F.struct(F.col("b").alias("venue_id"), F.col("a").alias("comparable_venue_id")))).alias("pair"), "similarity")
    order = Window.partitionBy("venue_id").orderBy(F.col("similarity").desc(), "comparable_venue_id")
    return both.select("pair.*", "similarity").select("venue_id", "comparable_venue_id", F.row_number().over(order).alias("rank"), "similarity")
