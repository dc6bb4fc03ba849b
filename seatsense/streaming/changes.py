"""Structured Streaming jobs over the booking change log and the slot update log.

The logs arrive as files in a folder, read in arrival order. Every job keeps
its progress in a Spark checkpoint folder, so a stopped query restarts where
it left off. Jobs that maintain tables apply each micro-batch with
``foreachBatch`` to the versioned state of :mod:`seatsense.plans.incremental`;
a micro-batch replayed after a restart finds its version committed and is
not applied again, and repeated deliveries lose to the change already applied, so
nothing is lost or applied twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatsense.functions.calendar import timestamp_literal
from seatsense.functions.labels import status_is
from seatsense.operators.sequences import max_before
from seatsense.plans import incremental
from seatsense.plans.incremental import VersionedState
from seatsense.session import materialize
from seatsense.sources.schemas import RESERVATION_CHANGES, SLOT_UPDATES

# Changes whose event time is this far behind the latest seen are dropped as too late.
LATE_LIMIT = dt.timedelta(days=7)

COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("op", T.StringType()),
    T.StructField("changes", T.LongType()),
])
HIGH_WATER = T.StructType([T.StructField("max_changed_at", T.TimestampNTZType())])


def read_log_stream(spark: SparkSession, folder: str, schema: T.StructType,
                    files_per_batch: int = 1) -> DataFrame:
    """A streaming DataFrame over the Parquet files of a log folder, oldest file first."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                        checkpoint: str, output_mode: str = "append", every: str | None = None):
    """Run ``handler`` on every micro-batch.

    By default the query processes everything available now and stops (a
    scheduled run; the next run resumes from the checkpoint). With ``every``
    (such as ``"1 minute"``) it keeps running with that trigger interval and
    the started query is returned without waiting.
    """
    writer = (stream.writeStream.outputMode(output_mode)
              .foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if every is not None:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _booking_handler(state: VersionedState, base: DataFrame,
                     after: Callable[[], None] | None = None) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        version, latest = state.begin(batch_id)
        if version is None:
            return
        newest = batch.agg(F.max("ingested_at")).first()[0]
        attempt = incremental.apply_booking_batch(state, base, batch, version, latest)
        state.commit(version, newest, attempt, batch_id)
        if after is not None:
            after()
    return handle


def stream_booking_changes(spark: SparkSession, changes: DataFrame, reservations: DataFrame,
                           root: str, checkpoint: str, every: str | None = None) -> VersionedState:
    """Apply the booking change stream to the booking table state under ``root``.

    The export is snapshotted once into the state folder; read the merged
    table with :func:`merged_bookings` and monthly visitors with
    :func:`incremental.current_monthly_visitors`. ``every`` keeps the query
    running (see :func:`run_until_caught_up`).
    """
    state = VersionedState(spark, root)
    base = state.snapshot_once("base", incremental.booking_base(reservations), "reservation_id")
    run_until_caught_up(changes, _booking_handler(state, base), checkpoint, every=every)
    return state


def merged_bookings(state: VersionedState) -> DataFrame:
    """The booking table maintained by :func:`stream_booking_changes`."""
    base = state.snapshot_once("base", None)
    return incremental.current_bookings(state, base)


def stream_slot_updates(spark: SparkSession, updates: DataFrame, slots: DataFrame,
                        root: str, checkpoint: str, every: str | None = None) -> VersionedState:
    """Apply the slot update stream to the slot table state; quarantine unknown slots' updates."""
    state = VersionedState(spark, root)
    slot_ids = state.snapshot_once("slot_ids", slots.select("slot_id").distinct(), "slot_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        version, latest = state.begin(batch_id)
        if version is None:
            return
        newest = batch.agg(F.max("ingested_at")).first()[0]
        attempt = incremental.apply_slot_batch(state, slot_ids, batch, version, latest)
        state.commit(version, newest, attempt, batch_id)

    run_until_caught_up(updates, handle, checkpoint, every=every)
    return state


def first_sellout_stream(updates: DataFrame) -> DataFrame:
    """Streaming aggregate: first moment each slot was reported sold out, and how often.

    Repeated deliveries are dropped by ``update_id`` in Spark's state store
    before they are counted.
    """
    sold = updates.where(status_is(F.col("status"), "SOLD_OUT")).dropDuplicates(["update_id"])
    return sold.groupBy("slot_id").agg(F.min("changed_at").alias("first_sold_out_at"),
                                       F.count(F.lit(1)).alias("reports"))


def run_first_sellout(updates: DataFrame, root: str, checkpoint: str) -> VersionedState:
    """Keep the first-sellout aggregate under ``root``: each micro-batch commits the complete result."""
    state = VersionedState(updates.sparkSession, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        version, _ = state.begin(batch_id)
        if version is None:
            return
        attempt = state.new_attempt()
        state.write(version, "first_sellout", batch, attempt)
        state.commit(version, None, attempt, batch_id)

    run_until_caught_up(first_sellout_stream(updates), handle, checkpoint, output_mode="complete")
    return state


FIRST_SELLOUT = T.StructType([
    T.StructField("slot_id", T.LongType()),
    T.StructField("first_sold_out_at", T.TimestampNTZType()),
    T.StructField("reports", T.LongType()),
])


def first_sellouts(state: VersionedState) -> DataFrame:
    """The latest committed first-sellout table."""
    v = state.latest()
    if v is None:
        return state.spark.createDataFrame([], FIRST_SELLOUT)
    return state.read(v, "first_sellout", FIRST_SELLOUT)


def hourly_change_counts_handler(state: VersionedState, late_limit: dt.timedelta = LATE_LIMIT):
    """``foreachBatch`` handler counting changes per (hour of ``changed_at``, op).

    A change is dropped when its ``changed_at`` is more than ``late_limit``
    before the latest ``changed_at`` of changes received strictly earlier
    (arrival order: ``ingested_at``, then ``change_id``). The running maximum
    is carried between micro-batches in the state; inside a micro-batch it is
    computed over range partitions of the batch (no single task orders the
    whole batch). Once a window's end passes ``latest - late_limit`` no later change can reach it: it
    leaves the open counts and is written once, with the version that closed it.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = state.spark
        version, latest = state.begin(batch_id)
        if version is None:
            return
        latest = state.same_stream(latest)
        counts = state.read(latest, "counts", COUNTS) if latest is not None else spark.createDataFrame([], COUNTS)
        carried = (state.read(latest, "high_water", HIGH_WATER).first() if latest is not None else None)
        carried_max = carried[0] if carried is not None else None
        limit_sec = int(late_limit.total_seconds())
        ranked = max_before(batch, ["ingested_at", "change_id"], "changed_at", "_seen")
        if carried_max is not None:
            ranked = ranked.withColumn("_seen", F.greatest(F.col("_seen"), timestamp_literal(carried_max)))
        kept = ranked.where(F.col("_seen").isNull()
                            | (F.col("changed_at") >= F.col("_seen") - F.expr(f"INTERVAL {limit_sec} SECONDS")))
        fresh = (kept.groupBy(F.date_trunc("hour", "changed_at").cast("timestamp_ntz").alias("window_start"), "op")
                 .agg(F.count(F.lit(1)).alias("changes")))
        batch_max = batch.agg(F.max("changed_at")).first()[0]
        high = max([x for x in (carried_max, batch_max) if x is not None], default=None)
        merged = (counts.select("window_start", "op", "changes")
                  .unionByName(fresh)
                  .groupBy("window_start", "op").agg(F.sum("changes").alias("changes")))
        if high is not None:
            mark = high - late_limit
            closed = (F.col("window_start") + F.expr("INTERVAL 1 HOUR")) <= timestamp_literal(mark)
        else:
            closed = F.lit(False)
        attempt = state.new_attempt()
        merged = materialize(merged.withColumn("closed", closed))
        state.write(version, "counts", merged.where(~F.col("closed")).drop("closed"), attempt)
        state.write(version, "closed", merged.where("closed").drop("closed"), attempt)
        state.write(version, "high_water", spark.createDataFrame([(high,)], HIGH_WATER), attempt)
        state.commit(version, batch.agg(F.max("ingested_at")).first()[0], attempt, batch_id)
    return handle


def run_hourly_change_counts(changes: DataFrame, root: str, checkpoint: str,
                             late_limit: dt.timedelta = LATE_LIMIT) -> VersionedState:
    """Event-time hourly counts of the change stream by operation, late data limited."""
    state = VersionedState(changes.sparkSession, root)
    deduped = changes.dropDuplicates(["change_id"])
    run_until_caught_up(deduped, hourly_change_counts_handler(state, late_limit), checkpoint)
    return state


def hourly_counts(state: VersionedState, emitted_only: bool = False) -> DataFrame:
    """The counted windows: those past the watermark, each written once, and unless ``emitted_only`` the open ones."""
    v = state.latest()
    counts = state.read_all("closed", COUNTS) if v is not None else state.spark.createDataFrame([], COUNTS)
    if v is not None and not emitted_only:
        counts = counts.unionByName(state.read(v, "counts", COUNTS))
    return counts.select("window_start", "op", F.col("changes").cast("bigint").alias("changes")).orderBy("window_start", "op")


# Combined log stream for the snapshot refresh -------------------------------------------

LOG_EVENT = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("key", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("party_size", T.IntegerType()),
    T.StructField("remaining_capacity", T.IntegerType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])


def as_log_events(changes: DataFrame | None, updates: DataFrame | None) -> DataFrame:
    """Both logs as one stream of events with a common schema (``kind`` tells them apart)."""
    parts = []
    if changes is not None:
        parts.append(changes.select(
            F.lit("booking").alias("kind"), F.col("change_id").alias("event_id"),
            F.col("reservation_id").alias("key"), "op", "status", "party_size",
            F.lit(None).cast("int").alias("remaining_capacity"), "changed_at", "ingested_at"))
    if updates is not None:
        parts.append(updates.select(
            F.lit("slot").alias("kind"), F.col("update_id").alias("event_id"),
            F.col("slot_id").alias("key"), F.lit(None).cast("string").alias("op"), "status",
            F.lit(None).cast("int").alias("party_size"), "remaining_capacity", "changed_at", "ingested_at"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_snapshot_on_change(spark: SparkSession, events: DataFrame, slots: DataFrame,
                               reservations: DataFrame, users: DataFrame, root: str, checkpoint: str,
                               folder: str, clock: Callable[[], dt.datetime] = dt.datetime.now) -> None:
    """Apply each micro-batch of both logs, then republish the snapshot of the current day.

    ``events`` comes from :func:`as_log_events`. After a micro-batch is applied
    to the booking and slot states, the full report is rebuilt from the merged
    tables and written as the snapshot of ``clock()``'s date, replacing that
    day's document only.
    """
    from seatsense.plans.snapshots import publish_daily_snapshot

    bookings_state = VersionedState(spark, f"{root}/bookings")
    slots_state = VersionedState(spark, f"{root}/slots")
    base = bookings_state.snapshot_once("base", incremental.booking_base(reservations), "reservation_id")
    slot_base = slots_state.snapshot_once("slots", slots, "slot_id")
    slot_ids = slot_base.select("slot_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        newest = batch.agg(F.max("ingested_at")).first()[0]
        changes = batch.where(F.col("kind") == "booking").select(
            F.col("event_id").alias("change_id"), F.col("key").alias("reservation_id"), "op", "status",
            "party_size", "changed_at", "ingested_at")
        updates = batch.where(F.col("kind") == "slot").select(
            F.col("event_id").alias("update_id"), F.col("key").alias("slot_id"), "remaining_capacity",
            "status", "changed_at", "ingested_at")
        version, latest = bookings_state.begin(batch_id)
        if version is not None:
            attempt = incremental.apply_booking_batch(bookings_state, base, changes, version, latest)
            bookings_state.commit(version, newest, attempt, batch_id)
        version, latest = slots_state.begin(batch_id)
        if version is not None:
            attempt = incremental.apply_slot_batch(slots_state, slot_ids, updates, version, latest)
            slots_state.commit(version, newest, attempt, batch_id)
        # Also when the batch was applied before a stop: its snapshot may be missing.
        current_slots = incremental.current_slots(slots_state, slot_base)
        current_bookings = incremental.current_bookings(bookings_state, base)
        publish_daily_snapshot(current_slots, current_bookings, users, clock(), folder)

    run_until_caught_up(events, handle, checkpoint)


CHANGE_SCHEMA = RESERVATION_CHANGES
UPDATE_SCHEMA = SLOT_UPDATES
