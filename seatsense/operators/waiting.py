"""Decide waiting bookings from the seats that their slots have left."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatsense.functions.labels import status_is
from seatsense.session import materialize

#: Parts into which the bookings of one slot and party size are split before they are ranked.
PARTS = 32


def _may_fit(waiting: DataFrame) -> DataFrame:
    """Bookings that could get seats, at most seats / party size of each slot and party size.

    Free seats only ever fall, so the confirmed bookings of one party size are the first of that size, and the
    n-th of them needs n times its size in seats. Large slots are ranked in parts first, then as a whole.
    """
    able = waiting.where(F.col("party_size").between(1, F.col("seats")))
    part = F.pmod(F.xxhash64("reservation_id"), F.lit(PARTS))
    for keys in (["slot_id", "party_size", part], ["slot_id", "party_size"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("turn")).cast("long")
        able = able.withColumn("place", place).where(F.col("place") * F.col("party_size") <= F.col("seats")).drop("place")
    return able


def pending_booking_decisions(bookings: DataFrame, slots: DataFrame) -> DataFrame:
    """Which pending bookings can be confirmed, first come, first served, and the seats left after each decision.

    ``bookings`` and ``slots`` hold current states, one row per id. Only available slots have free seats. A booking
    that doesn't fit takes none, and later, smaller ones still may. Without a known slot a booking isn't confirmed
    and ``seats_left`` is NULL.
    """
    free = (F.col("remaining_capacity") > 0) & status_is(F.col("status"), "AVAILABLE")
    seats = slots.select("slot_id", F.when(free, F.col("remaining_capacity")).otherwise(0).alias("seats"))
    pending = (bookings.where(status_is(F.col("status"), "PENDING"))
               .select("reservation_id", "slot_id", "party_size", F.struct("created_at", "reservation_id").alias("turn")))
    waiting = materialize(pending.join(seats, "slot_id", "left"))

    queues = _may_fit(waiting).groupBy("slot_id").agg(
        F.min("seats").alias("seats"), F.sort_array(F.collect_list(F.struct("turn", "party_size"))).alias("queue"))
    none_yet = F.slice(F.transform("queue", lambda b: F.struct(b["turn"].alias("turn"), F.lit(0).alias("left"))), 1, 0)
    start = F.struct(F.col("seats").alias("free"), none_yet.alias("confirmed"))

    def decide(state, booking):
        left = state["free"] - booking["party_size"]
        confirmed = F.concat(state["confirmed"], F.array(F.struct(booking["turn"].alias("turn"), left.alias("left"))))
        return F.when(left >= 0, F.struct(left.alias("free"), confirmed.alias("confirmed"))).otherwise(state)

    decided = queues.select("slot_id", F.aggregate("queue", start, decide)["confirmed"].alias("confirmed"))
    so_far = F.filter("confirmed", lambda c: c["turn"] <= F.col("turn"))
    own = F.exists("confirmed", lambda c: c["turn"]["reservation_id"] == F.col("reservation_id"))
    return waiting.join(decided, "slot_id", "left").select(
        "reservation_id", "slot_id", "party_size", F.coalesce(own, F.lit(False)).alias("confirmed"),
        F.coalesce(F.array_min(F.transform(so_far, lambda c: c["left"])), F.col("seats")).alias("seats_left"))
