"""Incremental maintenance of merged tables and monthly visitors from the change logs.

State lives in a folder of numbered versions::

    root/v=<n>/<attempt>/added/      bookings of the export first seen in version n, as they were then
    root/v=<n>/<attempt>/applied/    winning change per touched key (one row per booking or slot)
    root/v=<n>/<attempt>/monthly/    additive monthly totals: visitors and successful bookings
    root/v=<n>/<attempt>/quarantine/ updates for unknown slots first seen in version n
    root/_commits/<n>                marker written last: the attempt that counts, the ingestion
                                     watermark and the stream's micro-batch it came from

A version counts only once its marker exists, so a run that stops half way
leaves the last committed version intact and the next run redoes the rest.
Applying a change is "latest ``changed_at`` wins, ties to the larger id": a
change that is not newer than what was applied is ignored. That makes every
step idempotent - a repeated delivery, or a batch replayed after a restart,
changes nothing - and independent of arrival order.

Monthly totals are updated by deltas: for each booking whose winning change
moved, its old contribution is subtracted and the new one added, so history
is never recomputed. The merged tables are read by merging the export with
the ``applied`` rows (merge on read), so a run rewrites only the touched keys'
state, never the export.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatsense.functions.calendar import month_label, timestamp_literal
from seatsense.operators.bookings import dedupe_bookings, is_successful
from seatsense.operators.changes import is_delete

# Version of the state folder layout; state written under another layout is never read.
STATE_LAYOUT = 3

APPLIED_BOOKINGS = T.StructType([
    T.StructField("reservation_id", T.LongType()),
    T.StructField("month", T.StringType()),
    T.StructField("party_size", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("deleted", T.BooleanType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("change_id", T.LongType()),
])

#: What the totals need to know of a booking before any change.
ADDED_BOOKINGS = T.StructType([
    T.StructField("reservation_id", T.LongType()),
    T.StructField("month", T.StringType()),
    T.StructField("party_size", T.IntegerType()),
    T.StructField("status", T.StringType()),
])

MONTHLY = T.StructType([
    T.StructField("month", T.StringType()),
    T.StructField("visitors", T.LongType()),
    T.StructField("successes", T.LongType()),
])

APPLIED_SLOTS = T.StructType([
    T.StructField("slot_id", T.LongType()),
    T.StructField("remaining_capacity", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("update_id", T.LongType()),
])

QUARANTINE = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("slot_id", T.LongType()),
    T.StructField("remaining_capacity", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])


class VersionedState:
    """Numbered state versions under ``root`` with commit markers (see module doc).

    Every attempt at a version writes into its own fresh folder
    ``v=<n>/<attempt>/``; the commit marker names the attempt that counts. A
    stopped attempt is simply never committed, so nothing is ever overwritten
    or deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    @staticmethod
    def new_attempt() -> str:
        return uuid.uuid4().hex

    def path(self, version: int, part: str, attempt: str) -> str:
        return f"{self.root}/v={version}/{attempt}/{part}"

    def committed(self) -> list[int]:
        folder = self._Path(f"{self.root}/_commits")
        if not self._fs.exists(folder):
            return []
        return sorted(int(s.getPath().getName()) for s in self._fs.listStatus(folder)
                      if s.getPath().getName().isdigit())

    def latest(self) -> int | None:
        versions = self.committed()
        return versions[-1] if versions else None

    def _read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _write_text(self, path: str, text: str, replace: bool = True) -> None:
        out = self._fs.create(self._Path(path), replace)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def _marker(self, version: int) -> dict:
        return json.loads(self._read_text(f"{self.root}/_commits/{version}"))

    def watermark(self, version: int) -> dt.datetime | None:
        mark = self._marker(version).get("watermark")
        return dt.datetime.fromisoformat(mark) if mark else None

    def begin(self, batch_id: int) -> tuple[int | None, int | None]:
        """Version for a micro-batch of the running stream (None if it is committed already), and the one before it.

        A micro-batch is known by its stream's id, which belongs to the checkpoint folder, and its number. So a
        stream with a new checkpoint, whose numbers start again, isn't taken for the former one.
        """
        latest = self.latest()
        if latest is None:
            return 0, None
        mark = self._marker(latest)
        done = mark.get("stream") == self._stream() and mark["batch"] >= batch_id
        return None if done else latest + 1, latest

    def _stream(self) -> str | None:
        return self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")

    def same_stream(self, version: int | None) -> int | None:
        """``version`` if the running stream wrote it, else None: a new stream reads its log from the start."""
        return version if version is not None and self._marker(version).get("stream") == self._stream() else None

    def commit(self, version: int, watermark: dt.datetime | None, attempt: str, batch_id: int | None = None) -> None:
        """Make ``attempt`` the content of ``version`` (the marker is written last).

        Fails if another run has committed that version already.
        """
        body = {"watermark": watermark.isoformat() if watermark else None, "attempt": attempt,
                "stream": self._stream(), "batch": batch_id}
        self._write_text(f"{self.root}/_commits/{version}", json.dumps(body), replace=False)

    def read(self, version: int, part: str, schema: T.StructType | None = None) -> DataFrame:
        path = self.path(version, part, self._marker(version)["attempt"])
        if self._fs.exists(self._Path(path)):
            reader = self.spark.read if schema is None else self.spark.read.schema(schema)
            return reader.parquet(path)
        return self.spark.createDataFrame([], schema)

    def read_all(self, part: str, schema: T.StructType) -> DataFrame:
        """What all committed versions of the latest stream, or of runs without one, hold of a part that only grows."""
        marks = [(v, self._marker(v)) for v in self.committed()]
        paths = [self.path(v, part, m["attempt"]) for v, m in marks if m.get("stream") == marks[-1][1].get("stream")]
        paths = [p for p in paths if self._fs.exists(self._Path(p))]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write(self, version: int, part: str, df: DataFrame, attempt: str) -> None:
        df.write.mode("errorifexists").parquet(self.path(version, part, attempt))

    def snapshot_once(self, name: str, df: DataFrame | None, key: str | None = None) -> DataFrame:
        """Write ``df`` as the named snapshot the first time; later calls read the same snapshot.

        With ``key`` it is a table bucketed by that column, so joins on it in every later micro-batch shuffle only
        the changes. The session's catalog gets an entry for it; the files stay under ``root``.
        """
        marker = f"{self.root}/_ready/{name}"
        if not self._fs.exists(self._Path(marker)):
            if df is None:
                raise RuntimeError(f"no snapshot {name!r} under {self.root}")
            attempt = self.new_attempt()
            if key is None:
                df.write.mode("errorifexists").parquet(f"{self.root}/{name}/{attempt}")
            else:
                buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
                attempt = f"{attempt}_{key}_{buckets}"
                (df.repartition(buckets, key).write.mode("errorifexists").format("parquet").bucketBy(buckets, key).sortBy(key)
                 .option("path", f"{self.root}/{name}/{attempt}").saveAsTable(f"snapshot_{attempt}"))
            self._write_text(marker, attempt)
        attempt = self._read_text(marker).strip()
        path = f"{self.root}/{name}/{attempt}"
        if "_" not in attempt:
            return self.spark.read.parquet(path)
        if not self.spark.catalog.tableExists(f"snapshot_{attempt}"):
            _, rest = attempt.split("_", 1)
            key, buckets = rest.rsplit("_", 1)
            place = path.replace("\\", "\\\\").replace("'", "\\'")
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.spark.read.parquet(path).schema)
            self.spark.sql(f"CREATE TABLE snapshot_{attempt} ({columns}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) "
                           f"INTO {buckets} BUCKETS LOCATION '{place}'")
        return self.spark.table(f"snapshot_{attempt}")


def _newer(new_at: Column, new_id: Column, old_at: Column, old_id: Column) -> Column:
    """True when (new_at, new_id) comes after (old_at, old_id); anything beats a missing old."""
    return (old_at.isNull() | (new_at > old_at) | ((new_at == old_at) & (new_id > old_id)))


# Bookings ---------------------------------------------------------------------------------

def booking_base(reservations: DataFrame) -> DataFrame:
    """The export as one row per booking with its month: the state before any change."""
    return dedupe_bookings(reservations.select(
        "reservation_id", "user_id", "slot_id", "reservation_date", "party_size", "status",
        "updated_at")).withColumn("month", month_label(F.col("reservation_date")))


def _contribution(month: Column, party: Column, status: Column, live: Column, sign: int) -> Column:
    ok = live & F.coalesce(is_successful(status), F.lit(False))
    return F.struct(month.alias("month"),
                    F.when(ok, F.coalesce(party.cast("long"), F.lit(0)) * sign).otherwise(0).alias("visitors"),
                    F.when(ok, F.lit(sign)).otherwise(0).cast("long").alias("successes"))


def initial_monthly(base: DataFrame) -> DataFrame:
    """Monthly totals of the export before changes."""
    ok = base.where(is_successful(F.col("status")))
    return ok.groupBy("month").agg(F.coalesce(F.sum(F.col("party_size").cast("long")), F.lit(0)).alias("visitors"),
                                   F.count(F.lit(1)).alias("successes"))


def add_bookings(added: DataFrame, applied: DataFrame, monthly: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Applied changes and monthly totals after bookings that are new to the export are ``added``.

    A change may have come before its booking. Its visitors then move from the unknown month to the booking's.
    """
    p = applied.select(F.col("reservation_id").alias("id"), F.struct("month", "party_size", "status", "deleted").alias("p"))
    met = added.join(p, F.col("reservation_id") == F.col("id"), "left")
    changed = F.col("p").isNotNull()
    live = F.when(changed, ~F.col("p.deleted")).otherwise(F.lit(True))
    party, status = (F.when(changed, F.col(f"p.{c}")).otherwise(F.col(c)) for c in ("party_size", "status"))
    old = _contribution(F.col("p.month"), party, status, live & changed, -1)
    deltas = met.select(F.explode(F.array(old, _contribution(F.col("month"), party, status, live, 1))).alias("d")).select("d.*")
    totals = monthly.unionByName(deltas).groupBy("month").agg(F.sum("visitors").alias("visitors"), F.sum("successes").alias("successes"))
    months = added.select(F.col("reservation_id").alias("id"), F.struct("month").alias("b"))
    placed = applied.join(months, F.col("reservation_id") == F.col("id"), "left").withColumn(
        "month", F.when(F.col("b").isNotNull(), F.col("b.month")).otherwise(F.col("month")))
    return placed.select(*APPLIED_BOOKINGS.fieldNames()), totals


def apply_booking_batch(state: VersionedState, base: DataFrame, changes: DataFrame, version: int, previous: int | None,
                        added: DataFrame | None = None) -> str:
    """Write version ``version`` = version ``previous`` plus ``changes``; returns the attempt to commit.

    ``added`` are bookings of ``base`` that the previous version didn't know. Without a previous version all are new.
    """
    spark = state.spark
    attempt = state.new_attempt()
    prev_applied = state.read(previous, "applied", APPLIED_BOOKINGS) if previous is not None else spark.createDataFrame([], APPLIED_BOOKINGS)
    prev_monthly = state.read(previous, "monthly", MONTHLY) if previous is not None else initial_monthly(base)
    if added is not None:
        state.write(version, "added", added.select(*ADDED_BOOKINGS.fieldNames()), attempt)
        added = spark.read.schema(ADDED_BOOKINGS).parquet(state.path(version, "added", attempt))
        base = added if previous is None else base.select(*ADDED_BOOKINGS.fieldNames()).unionByName(added)
        if previous is None:
            prev_monthly = initial_monthly(base)
        else:
            prev_applied, prev_monthly = add_bookings(added, prev_applied, prev_monthly)

    last = (changes.groupBy("reservation_id")
            .agg(F.max(F.struct("changed_at", "change_id", "op", "status", "party_size")).alias("c")))
    prev = prev_applied.select("reservation_id", F.struct(*[c for c in APPLIED_BOOKINGS.fieldNames()
                                                           if c != "reservation_id"]).alias("p"))
    b = base.select("reservation_id", F.struct("month", "party_size", "status").alias("b"))
    touched = last.join(prev, "reservation_id", "left").join(b, "reservation_id", "left")
    wins = _newer(F.col("c.changed_at"), F.col("c.change_id"), F.col("p.changed_at"), F.col("p.change_id"))
    moved = touched.where(wins)

    had_prev = F.col("p").isNotNull()
    old_month = F.when(had_prev, F.col("p.month")).otherwise(F.col("b.month"))
    old_live = F.when(had_prev, ~F.col("p.deleted")).otherwise(F.col("b").isNotNull())
    old = _contribution(old_month, F.when(had_prev, F.col("p.party_size")).otherwise(F.col("b.party_size")),
                        F.when(had_prev, F.col("p.status")).otherwise(F.col("b.status")), old_live, -1)
    new_deleted = is_delete(F.col("c.op"))
    new = _contribution(old_month, F.col("c.party_size"), F.col("c.status"), ~new_deleted, 1)
    deltas = moved.select(F.explode(F.array(old, new)).alias("d")).select("d.*")
    monthly = (prev_monthly.unionByName(deltas)
               .groupBy("month").agg(F.sum("visitors").alias("visitors"), F.sum("successes").alias("successes")))

    new_rows = moved.select("reservation_id", old_month.alias("month"),
                            F.col("c.party_size").alias("party_size"), F.col("c.status").alias("status"),
                            new_deleted.alias("deleted"), F.col("c.changed_at").alias("changed_at"),
                            F.col("c.change_id").alias("change_id"))
    kept = prev_applied.join(moved.select("reservation_id"), "reservation_id", "left_anti")
    state.write(version, "applied", kept.unionByName(new_rows), attempt)
    state.write(version, "monthly", monthly.select(*MONTHLY.fieldNames()), attempt)
    return attempt


def current_monthly_visitors(state: VersionedState, base: DataFrame | None = None) -> DataFrame:
    """Monthly visitors as of the latest committed version (months with successes only)."""
    v = state.latest()
    monthly = initial_monthly(base) if v is None else state.read(v, "monthly", MONTHLY)
    return (monthly.where(F.col("successes") > 0)
            .select("month", F.col("visitors").cast("bigint").alias("total_visitors"))
            .orderBy(F.col("month").asc_nulls_first()))


def current_bookings(state: VersionedState, base: DataFrame) -> DataFrame:
    """The merged booking table: the export with every committed winning change applied."""
    v = state.latest()
    applied = (state.read(v, "applied", APPLIED_BOOKINGS) if v is not None
               else state.spark.createDataFrame([], APPLIED_BOOKINGS))
    a = applied.select("reservation_id", F.struct("party_size", "status", "deleted", "changed_at").alias("a"))
    joined = base.join(a, "reservation_id", "full_outer")
    has = F.col("a").isNotNull()
    return (joined.where(~has | ~F.col("a.deleted"))
            .select("reservation_id", "user_id", "slot_id", "reservation_date",
                    F.when(has, F.col("a.party_size")).otherwise(F.col("party_size")).alias("party_size"),
                    F.when(has, F.col("a.status")).otherwise(F.col("status")).alias("status"),
                    F.when(has, F.col("a.changed_at")).otherwise(F.col("updated_at")).alias("updated_at")))


def run_incremental_monthly(spark: SparkSession, reservations: DataFrame, changes: DataFrame,
                            root: str, until: dt.datetime | None = None) -> DataFrame:
    """Apply every change received after the last committed run (up to ``until``); return monthly visitors.

    Progress is the ingestion watermark stored with each commit. Changes received at that very moment
    are read again, since more may have come with the same time; applying one twice has no effect. A run that
    stops before its commit is redone from the previous commit by the next run.

    The state keeps every booking as the export first had it. Bookings that are new to the export join it and the totals
    together, so the export may grow between runs.
    """
    state = VersionedState(spark, root)
    previous = state.latest()
    known = state.read_all("added", ADDED_BOOKINGS) if previous is not None else spark.createDataFrame([], ADDED_BOOKINGS)
    added = booking_base(reservations).join(known.select("reservation_id"), "reservation_id", "left_anti")
    mark = state.watermark(previous) if previous is not None else None
    pending = changes
    if mark is not None:
        pending = pending.where(F.col("ingested_at") >= timestamp_literal(mark))
    if until is not None:
        pending = pending.where(F.col("ingested_at") <= timestamp_literal(until))
    newest = pending.agg(F.max("ingested_at")).first()[0]
    if newest is None and previous is not None and added.isEmpty():
        return current_monthly_visitors(state)
    if newest is not None:
        pending = pending.where(F.col("ingested_at") <= timestamp_literal(newest))
    version = 0 if previous is None else previous + 1
    attempt = apply_booking_batch(state, known, pending, version, previous, added)
    state.commit(version, newest or mark, attempt)
    return current_monthly_visitors(state)


# Slots ------------------------------------------------------------------------------------

def apply_slot_batch(state: VersionedState, slot_ids: DataFrame, updates: DataFrame,
                     version: int, previous: int | None) -> str:
    """Write version ``version``: winning updates of known slots and newly seen unknown-slot updates.

    Returns the attempt to commit.
    """
    spark = state.spark
    prev_applied = (state.read(previous, "applied", APPLIED_SLOTS) if previous is not None
                    else spark.createDataFrame([], APPLIED_SLOTS))
    known = updates.join(slot_ids, "slot_id", "left_semi")
    unknown = updates.join(slot_ids, "slot_id", "left_anti").dropDuplicates(["update_id"])
    if previous is not None:
        earlier = all_quarantine(state, previous)
        unknown = unknown.join(earlier.select("update_id"), "update_id", "left_anti")
    last = (known.groupBy("slot_id")
            .agg(F.max(F.struct("changed_at", "update_id", "remaining_capacity", "status")).alias("c")))
    prev = prev_applied.select("slot_id", F.struct("changed_at", "update_id").alias("p"))
    moved = (last.join(prev, "slot_id", "left")
             .where(_newer(F.col("c.changed_at"), F.col("c.update_id"), F.col("p.changed_at"), F.col("p.update_id"))))
    new_rows = moved.select("slot_id", F.col("c.remaining_capacity").alias("remaining_capacity"),
                            F.col("c.status").alias("status"), F.col("c.changed_at").alias("changed_at"),
                            F.col("c.update_id").alias("update_id"))
    kept = prev_applied.join(moved.select("slot_id"), "slot_id", "left_anti")
    attempt = state.new_attempt()
    state.write(version, "applied", kept.unionByName(new_rows), attempt)
    state.write(version, "quarantine", unknown.select(*QUARANTINE.fieldNames()), attempt)
    return attempt


def all_quarantine(state: VersionedState, upto: int | None = None) -> DataFrame:
    """Every quarantined update of committed versions up to ``upto`` (default: latest)."""
    versions = [v for v in state.committed() if upto is None or v <= upto]
    frames = [state.read(v, "quarantine", QUARANTINE) for v in versions]
    out = state.spark.createDataFrame([], QUARANTINE)
    for f in frames:
        out = out.unionByName(f)
    return out


def current_slots(state: VersionedState, slots: DataFrame) -> DataFrame:
    """The merged slot table: slots with every committed winning update applied."""
    v = state.latest()
    applied = (state.read(v, "applied", APPLIED_SLOTS) if v is not None
               else state.spark.createDataFrame([], APPLIED_SLOTS))
    a = applied.select("slot_id", F.struct("remaining_capacity", "status", "changed_at").alias("a"))
    has = F.col("a").isNotNull()
    return (slots.join(a, "slot_id", "left")
            .select(*[c for c in slots.columns if c not in ("remaining_capacity", "status", "updated_at")],
                    F.when(has, F.col("a.remaining_capacity")).otherwise(F.col("remaining_capacity"))
                    .alias("remaining_capacity"),
                    F.when(has, F.col("a.status")).otherwise(F.col("status")).alias("status"),
                    F.when(has, F.col("a.changed_at")).otherwise(F.col("updated_at")).alias("updated_at")))
