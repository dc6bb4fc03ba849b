"""Session helpers: building a local session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(app_name: str = "seatsense", cores: int | str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A single-machine session for development and tests.

    The web UI stays off; AQE is on so shuffle partitions coalesce at run time.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


_LOCAL_WORK: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables, checkpoints and stream state.

    It is the session's ``spark.checkpoint.dir``. On a cluster that setting must
    name storage every executor can reach, so a missing value is an error there.
    A local-mode session is a single machine: when the setting is unset a fresh
    temporary folder is created once per application, used as the RDD
    checkpoint folder too, and returned from then on.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if path:
        return path.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; set it to a folder all executors share")
    app = sc.applicationId
    if app not in _LOCAL_WORK:
        _LOCAL_WORK[app] = tempfile.mkdtemp(prefix="seatsense-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(os.path.join(_LOCAL_WORK[app], "rdd-checkpoints"))
    return _LOCAL_WORK[app]


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under :func:`work_dir`."""
    return "/".join([work_dir(spark), *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable; returns the RDD checkpoint folder."""
    base = work_dir(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base + "/rdd-checkpoints")
    return sc.getCheckpointDir()


def materialize(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Compute a small intermediate result once and keep it in the shared checkpoint folder.

    Used for partial aggregates that several branches of a plan read: each
    large input is then scanned once, the lineage is cut, and a lost executor
    re-reads the checkpoint files instead of recomputing the scan.
    ``partitions=1`` suits results whose size is bounded by a fixed key space
    (times of day, weekdays, months): later aggregations over a single
    partition need no shuffle. The result is moved after it is computed, so the
    computation itself keeps all its tasks.
    """
    ensure_checkpoint_dir(df.sparkSession)
    if partitions is not None:
        df = df.repartition(partitions)
    return df.checkpoint(eager=True)


def materialize_all(frames: list[DataFrame], partitions: list[int | None] | None = None) -> list[DataFrame]:
    """:func:`materialize` several independent results as concurrent Spark jobs."""
    from concurrent.futures import ThreadPoolExecutor

    parts = partitions or [None] * len(frames)
    with ThreadPoolExecutor(max_workers=max(1, len(frames))) as pool:
        return list(pool.map(lambda fp: materialize(fp[0], fp[1]), zip(frames, parts)))
