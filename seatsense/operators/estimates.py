"""Estimates: sketch-based distinct counts and quantiles, sampled demand and frequent labels.

Each estimate runs in one pass with bounded state per group, so it costs the
same whatever the number of distinct values:

* distinct counts use HyperLogLog sketches, which merge: per-slot sketches
  are joined to slots (one row per slot on each side) and unioned per venue;
* quantiles use Spark's ``percentile_approx`` with a rank error of 0.1%;
* frequent labels use a Misra-Gries summary per partition (``k`` counters),
  merged by summation; each count is under-estimated by at most ``N / (k+1)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatsense.functions.calendar import month_label
from seatsense.operators.bookings import filter_successful_bookings
from seatsense.operators.demand import slot_measure_columns, time_slot_preference

# Relative standard deviation of distinct-count estimates (HLL++); 5% is five sigmas away.
DISTINCT_RSD = 0.01
# log2 of the number of HLL buckets for mergeable sketches (about 0.8% standard error).
SKETCH_LG_K = 14
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 1000


def approx_distinct_bookers_by_month(reservations: DataFrame) -> DataFrame:
    """Estimated distinct users with a successful booking, per month (NULL month a group)."""
    ok = filter_successful_bookings(reservations).where(F.col("user_id").isNotNull())
    return (ok.groupBy(month_label(F.col("reservation_date")).alias("month"))
            .agg(F.approx_count_distinct("user_id", DISTINCT_RSD).alias("bookers"))
            .orderBy(F.col("month").asc_nulls_first()))


def approx_party_size_quantiles(reservations: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of successful bookings' party sizes, per month."""
    ok = filter_successful_bookings(reservations).where(F.col("party_size").isNotNull())
    q = F.percentile_approx("party_size", [0.5, 0.9], QUANTILE_ACCURACY)
    return (ok.groupBy(month_label(F.col("reservation_date")).alias("month"))
            .agg(q.alias("q"))
            .select("month", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))
            .orderBy(F.col("month").asc_nulls_first()))


def approx_sellout_minutes_quantiles(slots: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of minutes to sell out, per slot time."""
    m = slot_measure_columns(slots).where((F.col("sold_out") == 1) & F.col("sellout_minutes").isNotNull())
    q = F.percentile_approx("sellout_minutes", [0.5, 0.9], QUANTILE_ACCURACY)
    return (m.groupBy("reservation_time")
            .agg(F.count(F.lit(1)).alias("sold_out_slots"), q.alias("q"))
            .select("reservation_time", "sold_out_slots",
                    F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"))
            .orderBy(F.col("reservation_time").asc_nulls_first()))


def approx_distinct_users_by_venue(reservations: DataFrame, slots: DataFrame,
                                   lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct bookers per venue.

    Bookings are reduced to one HLL sketch per slot, joined to the slot table
    (one row per slot on each side, so neither a hot user nor a hot venue
    skews the join), and the sketches of a venue's slots are unioned.
    """
    per_slot = (reservations.where(F.col("user_id").isNotNull() & F.col("slot_id").isNotNull())
                .groupBy("slot_id").agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch")))
    joined = per_slot.join(slots.select("slot_id", "venue_id"), "slot_id")
    return (joined.groupBy("venue_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("users"))
            .orderBy("venue_id"))


def sampled_time_slot_preference(slots: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Demand by slot time from a random sample of slots (each kept with probability ``fraction``).

    A hash of seed and ``slot_id`` decides, so the same seed gives the same slots however the files are split.
    """
    ticket = F.pmod(F.xxhash64(F.lit(seed), "slot_id"), F.lit(1_000_000))
    return time_slot_preference(slots.where(ticket < fraction * 1_000_000))


def misra_gries_summarizer(k: int):
    """A ``mapInPandas`` function: one partition's Misra-Gries summary of column ``v`` and its row count.

    Returns rows (label, count, False) for at most ``k`` labels and one row
    (NULL, rows in the partition, True). The function is built here, with no
    reference to this package, so executors can run it without installing it.
    """
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, int] = {}
        total = 0
        for batch in batches:
            total += len(batch)
            for label, c in batch["v"].dropna().value_counts().items():
                counts[label] = counts.get(label, 0) + int(c)
            if len(counts) > k:
                cut = sorted(counts.values(), reverse=True)[k]
                counts = {lab: c - cut for lab, c in counts.items() if c > cut}
        rows = [(lab, c, False) for lab, c in counts.items()] + [(None, total, True)]
        yield pd.DataFrame(rows, columns=["v", "n", "is_total"])
    return summarize


def approx_frequent_age_labels(users: DataFrame, share: float = 0.01, counters: int = 2000) -> DataFrame:
    """Raw age labels carried by at least ``share`` of users, with under-estimated counts.

    Every partition keeps at most ``counters`` labels (Misra-Gries); summaries
    are summed per label. A label's estimate is at most its count and at least
    its count minus ``N / (counters + 1)``; labels whose estimate reaches
    ``share - 1 / (counters + 1)`` of all users are returned, so every label at
    or above ``share`` is found and none below ``share - 0.1%`` is.
    """
    summaries = users.select(F.col("age_group").alias("v")).mapInPandas(
        misra_gries_summarizer(counters), "v string, n long, is_total boolean")
    merged = summaries.groupBy("v", "is_total").agg(F.sum("n").alias("n"))
    total = merged.where("is_total").agg(F.sum("n").alias("_all"))
    threshold = F.col("_all") * F.lit(share - 1.0 / (counters + 1))
    return (merged.where(~F.col("is_total")).crossJoin(F.broadcast(total))
            .where(F.col("n") >= threshold)
            .select(F.col("v").alias("age_group"), F.col("n").alias("users"))
            .orderBy(F.col("users").desc(), "age_group"))
