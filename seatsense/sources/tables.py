"""Readers for the booking tables.

Every reader declares the table's schema (``sources.schemas``), fails before
any data is read when a required column is missing, prunes to the requested
columns and casts each one to its declared type. Parquet files and JDBC
databases go through the same conformance step, so every later job sees the
same types whatever the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatsense.sources.schemas import ID_COLUMNS, TABLES, project


class MissingColumnError(ValueError):
    """A source lacks a column the job declares as required."""


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select the schema's columns from ``df``, cast to the declared types.

    Names match case-insensitively (databases often upper-case them) and come
    out with the declared spelling. Raises :class:`MissingColumnError` naming
    every absent column; the check uses metadata only.
    """
    available = {f.name.lower(): f for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name.lower() not in available]
    if missing:
        raise MissingColumnError(f"{table} lacks required columns: {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        src = available[field.name.lower()]
        col = F.col(f"`{src.name}`")
        if src.dataType != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read Parquet table ``name`` from ``source_dir`` into its declared schema.

    Only ``columns`` (default: all declared columns) are scanned; filters that
    later jobs apply are pushed into the Parquet scan by the optimizer.
    """
    schema = project(TABLES[name], columns)
    return conform(spark.read.parquet(table_path(source_dir, name)), schema, name)


def read_tables(spark: SparkSession, source_dir: str,
                wanted: dict[str, list[str] | None]) -> dict[str, DataFrame]:
    """Read several tables at once; all schema checks run before any job starts."""
    return {name: read_table(spark, source_dir, name, cols) for name, cols in wanted.items()}


def read_jdbc_table(spark: SparkSession, url: str, name: str, *, dbtable: str | None = None,
                    columns: list[str] | None = None, num_partitions: int | None = None,
                    properties: dict[str, str] | None = None, quote: str = '"',
                    fetch_size: int = 10_000) -> DataFrame:
    """Read table ``name`` from a database in parallel ranges of its id column.

    The id column (``slot_id``, ``reservation_id``, ...) is split into
    ``num_partitions`` ranges between its minimum and maximum, so each task
    reads one slice and no executor sees the whole table. Text columns are
    requested as strings, so a database ``TIME`` column arrives as its
    ``HH:mm:ss`` text with no time-zone shift. ``quote`` is the database's
    identifier quote (a backtick for MySQL without ANSI quotes).
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    dbtable = dbtable or name
    schema = project(TABLES[name], columns)
    id_col = ID_COLUMNS[name]

    probe = spark.read.jdbc(url, f"(SELECT * FROM {dbtable} WHERE 1 = 0) probe", properties=props)
    conform(probe, schema, name)  # fails here, before any row is read
    present = {f.name.lower(): f.name for f in probe.schema.fields}
    id_stored = present.get(id_col.lower(), id_col)

    q = f"{quote}{id_stored}{quote}"
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({q}) AS lo, MAX({q}) AS hi FROM {dbtable}) bounds",
        properties=props).first()
    lo, hi = bounds[0], bounds[1]
    text_cols = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    if text_cols:
        props["customSchema"] = ", ".join(f"{present[c.lower()]} STRING" for c in text_cols)
    if lo is None:
        df = spark.read.jdbc(url, dbtable, properties=props)
    else:
        parts = num_partitions or spark.sparkContext.defaultParallelism
        df = spark.read.jdbc(url, dbtable, column=id_stored, lowerBound=int(lo),
                             upperBound=int(hi) + 1, numPartitions=max(1, int(parts)),
                             properties=props)
    return conform(df, schema, name)
