"""Order-dependent computations that stay balanced however skewed the keys are.

A window partitioned by a key sorts all rows of that key in one task; with a
key holding a large share of the data that task holds it all. Here the rows
are instead range-partitioned on the full sort order (sampled split points,
so every partition gets a similar share whatever the key distribution), the
work is done inside each partition, and partition boundaries are repaired
from a small summary with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatsense.session import materialize

PID = "_pid"


def _ranged(df: DataFrame, order: list[str], partitions: int | None) -> DataFrame:
    """Rows range-partitioned on ``order`` with their partition number, materialized.

    Materializing fixes each row's partition number, so the per-partition
    summary and the rows agree.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartitionByRange(n, *order).withColumn(PID, F.spark_partition_id()))


def max_before(df: DataFrame, order: list[str], value: str, name: str,
               partitions: int | None = None) -> DataFrame:
    """Add ``name``: the largest ``value`` over all rows strictly before each row in ``order``.

    ``order`` must identify rows uniquely. Inside a range partition a running
    window gives the maximum so far; the maxima of all earlier partitions come
    from a one-row-per-partition summary (broadcast).
    """
    ranged = _ranged(df, order, partitions)
    per_part = ranged.groupBy(PID).agg(F.max(value).alias("_part_max"))
    earlier = per_part.select(PID, F.max("_part_max").over(
        Window.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    within = F.max(value).over(Window.partitionBy(PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    return (ranged.join(F.broadcast(earlier), PID, "left")
            .withColumn(name, F.greatest(within, F.col("_carry")))
            .drop(PID, "_carry"))


def next_in_group(df: DataFrame, group: str, order: list[str], value: str, name: str,
                  partitions: int | None = None, drop_repeats_of: str | None = None) -> DataFrame:
    """Add ``name``: ``value`` of the next row of the same ``group`` in ``order`` (NULL for the last).

    Rows are range-partitioned on (group, order); a window per (partition,
    group) finds the next row inside a partition, and the last row of each
    partition looks up the first row of the following non-empty partition.
    With ``drop_repeats_of``, rows equal to their predecessor in that column
    (repeated deliveries, which sort next to each other) are dropped first.
    """
    keys = [group, *order]
    ranged = _ranged(df, keys, partitions)
    w = Window.partitionBy(PID, group).orderBy(*order)
    if drop_repeats_of is not None:
        ranged = (ranged.withColumn("_prev", F.lag(drop_repeats_of).over(w))
                  .where(F.col("_prev").isNull() | (F.col("_prev") != F.col(drop_repeats_of)))
                  .drop("_prev"))
    row_key = F.struct(*[F.col(k) for k in keys])
    bounds = ranged.groupBy(PID).agg(F.min(row_key).alias("_first"), F.max(row_key).alias("_last"),
                                     F.min(F.struct(*[F.col(k) for k in keys], F.col(value).alias("_v")))
                                     .alias("_first_row"))
    nxt = bounds.select(PID, "_last", F.lead("_first_row").over(Window.orderBy(PID)).alias("_next"))
    inside = F.lead(value).over(w)
    across = F.when((row_key == F.col("_last")) & (F.col(f"_next.{group}") == F.col(group)),
                    F.col("_next._v"))
    return (ranged.join(F.broadcast(nxt), PID, "left")
            .withColumn(name, F.coalesce(inside, across))
            .drop(PID, "_last", "_next"))
