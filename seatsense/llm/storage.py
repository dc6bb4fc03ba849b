"""Reading the corpus and keeping intermediate tables where every executor finds them."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatsense.session import work_path


def read_corpus(spark: SparkSession, source_dir: str, table: str = "documents") -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table once under the shared work folder and read it back.

    Later steps then neither recompute it nor depend on the executors that made
    it, and its true size is known to the optimizer, which broadcasts it only
    when it is below the session's limit. Each call uses a folder of its own.
    """
    path = work_path(df.sparkSession, "corpus", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_shipped: set[str] = set()

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
#: What Spark puts into a batch by default, and what tasks of this package get.
USUAL_BATCH, SMALL_BATCH = 64 << 20, 8 << 20


def ship_package(spark: SparkSession) -> None:
    """Prepare the session for jobs whose tasks run this package's Python code.

    The package is sent to the executors once per application. Rows go to the tasks in batches of
    ``SMALL_BATCH`` bytes, unless the session has a limit of its own, so long texts don't pile up in memory.
    """
    if int(spark.conf.get(BATCH_BYTES).rstrip("b")) == USUAL_BATCH:
        spark.conf.set(BATCH_BYTES, SMALL_BATCH)
    app = spark.sparkContext.applicationId
    if app not in _shipped:
        root = Path(__file__).resolve().parents[2]
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/seatsense", "zip", root, Path(__file__).resolve().parents[1].name)
        spark.sparkContext.addPyFile(archive)
        _shipped.add(app)


def packed(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one struct, so added columns never clash with theirs."""
    return F.struct(*[docs[f"`{c}`"] for c in docs.columns])
