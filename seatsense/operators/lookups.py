"""Looking up rows by key where a few keys, or a missing key, hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatsense.session import materialize

#: A key with at least one in so many rows is frequent, so there are never more than that.
FREQUENT = 1000
#: Rows without a partner to look for are spread over so many keys.
SPREAD = 10_000


def look_up(rows: DataFrame, table: DataFrame, key: str, row_id: str) -> DataFrame:
    """Left join of ``rows`` to ``table``, which has one row for each ``key``; ``row_id`` tells rows apart.

    Frequent keys get their values by a broadcast of those few rows of ``table``. They and rows without a
    key then take part in the join of all others under keys that are spread evenly and match nothing, so no task
    gets more than a small share of the rows.
    """
    names = [c for c in table.columns if c != key]
    values = F.struct(*names)
    counts = materialize(rows.where(F.col(key).isNotNull()).groupBy(key).count())
    total = counts.agg(F.sum("count")).first()[0] or 0
    frequent = counts.where(F.col("count") * FREQUENT >= total).select(F.col(key).alias("_often"))
    few = frequent.join(table.select(F.col(key).alias("_id"), values.alias("_known")), F.col("_often") == F.col("_id"), "left").drop("_id")
    settled = F.col(key).isNull() | F.col("_often").isNotNull()
    keyed = (rows.join(F.broadcast(few), F.col(key) == F.col("_often"), "left")
             .withColumn("_spread", F.when(settled, F.pmod(F.xxhash64(row_id), F.lit(SPREAD)) + 1).otherwise(F.lit(0))))
    # Any id modulo 1 is 0; as a column of the table it takes part in the shuffle.
    others = table.select(F.col(key).alias("_id"), (F.col(key) % 1).cast("long").alias("_zero"), values.alias("_found"))
    joined = keyed.join(others, (F.col(key) == F.col("_id")) & (F.col("_spread") == F.col("_zero")), "left")
    value = F.coalesce("_known", "_found")
    return joined.select(*rows.columns, *[value[name].alias(name) for name in names])
