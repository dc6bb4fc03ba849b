"""How complete the source tables are, and which of their references lead nowhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatsense.functions.labels import strip_unicode

#: Columns that name rows of another table: (table, column) to (table, column).
REFERENCES = {
    ("reservations", "user_id"): ("users", "user_id"),
    ("reservations", "slot_id"): ("reservation_slots", "slot_id"),
    ("slot_updates", "slot_id"): ("reservation_slots", "slot_id"),
    ("reservation_changes", "reservation_id"): ("reservations", "reservation_id"),
}


def audit_table(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """One row per column of table ``name``: rows, NULLs, blank texts, different values, references without a target.

    The table is read once and reduced to one row per column and value, with its number of rows. All figures,
    the search for targets included, come from these, so a frequent value is a single row by then.
    """
    table = tables[name]
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in table.columns])
    counted = table.select(F.inline(values)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    referring = {column: target for (source, column), target in REFERENCES.items() if source == name}
    targets = [tables[other].select(F.lit(column).alias("column_name"), F.col(key).cast("string").alias("value")).distinct()
               for column, (other, key) in referring.items()]
    if targets:
        found = reduce(DataFrame.union, targets).withColumn("found", F.lit(True))
        counted = counted.join(found, ["column_name", "value"], "left")
    else:
        counted = counted.withColumn("found", F.lit(None).cast("boolean"))

    def rows_where(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    figures = counted.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), rows_where(F.col("value").isNull()).alias("nulls"),
        rows_where(strip_unicode(F.col("value")) == "").alias("blanks"), F.count("value").alias("distinct_values"),
        rows_where(F.col("value").isNotNull() & F.col("found").isNull()).alias("unmatched"))
    columns = table.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in table.columns])).alias("column_name"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("row_count", "nulls", "blanks", "distinct_values")]
    unmatched = F.when(F.col("column_name").isin(*referring), F.coalesce("unmatched", F.lit(0)))
    return (columns.join(figures, "column_name", "left")
            .select(F.lit(name).alias("table_name"), "column_name", *counts, unmatched.alias("unmatched")))


def source_table_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`audit_table` for every table, also empty ones."""
    return reduce(DataFrame.unionByName, [audit_table(tables, name) for name in tables])
