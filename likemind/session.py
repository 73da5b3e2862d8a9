"""SparkSession setup, plus helpers for partitioning and running actions concurrently."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Spark regenerates the plan description after every stage, which is costly for long matrix factorization plans.
    "spark.sql.ui.explainMode": "simple",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs reuse plans across rounds, folds and iterations, and generate far more classes than the default limit of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
}
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_ACTIONS = 8
_CONCURRENT_ROWS = 5_000_000
_ADAPTIVE = "spark.sql.adaptive.enabled"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("likemind").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def parallelism(spark: SparkSession) -> int:
    """Return the partition count for stages that adaptive query execution (AQE) cannot size.

    Uses ``spark.sql.shuffle.partitions``, with a minimum of one partition per core. Spark's default of 200
    is meant for clusters, so a local session gets one partition per core if the setting is unset.
    """
    configured = (
        spark.conf.get(SHUFFLE_PARTITIONS, "1")
        if is_local(spark)
        else spark.conf.get(SHUFFLE_PARTITIONS)
    )
    return max(spark.sparkContext.defaultParallelism, int(configured))


def partitions_for(spark: SparkSession, rows: int, fewest: int, most: int) -> int:
    """Return a partition count for expensive tasks, targeting no more than ``most`` rows per partition.

    Uses every core as long as each partition gets about ``fewest`` rows or more.
    """
    return max(
        1,
        min(spark.sparkContext.defaultParallelism, math.ceil(rows / fewest)),
        math.ceil(rows / most),
    )


def spread(frame: DataFrame, *keys: str | Column, at_least: int = 1) -> DataFrame:
    """Repartition by ``keys`` into ``at_least`` or more partitions before a step that fans out rows.

    AQE sizes partitions by input bytes and would otherwise run such a step in too few tasks.
    """
    return frame.repartition(max(at_least, parallelism(frame.sparkSession)), *keys)


def without_aqe(frame: DataFrame) -> DataFrame:
    """Return ``frame`` with AQE disabled for queries derived from it. Other queries are unaffected.

    AQE replans after every shuffle, which is expensive and has no benefit for a long chain of fixed shuffles.
    """
    return _with_setting(frame, _ADAPTIVE, "false")


def with_shuffle_cleanup(frame: DataFrame) -> DataFrame:
    """Return ``frame`` for use in a single action whose shuffle files are deleted as soon as it finishes.

    Otherwise shuffle files from every step of a job accumulate until the driver runs garbage collection.
    """
    return _with_setting(frame, _SHUFFLE_CLEANUP, "true")


def _with_setting(frame: DataFrame, name: str, value: str) -> DataFrame:
    """Bind ``frame`` to a separate session with one setting overridden.

    A union runs in the session of its left side, so the caller's session is not modified.
    """
    spark = frame.sparkSession
    empty_df = _empty_frame(
        spark, frozenset((spark.conf.getAll | {name: value}).items())
    )
    return empty_df.unionByName(frame, allowMissingColumns=True)


@lru_cache(16)
def _empty_frame(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> DataFrame:
    session = spark.newSession()
    for name, value in settings - session.conf.getAll.items():
        session.conf.set(name, value)
    return session.range(0).limit(0).select()


def run_concurrently(
    spark: SparkSession, action: Callable, arguments: Iterable, rows_each: int = 0
) -> list:
    """Run independent Spark actions concurrently and return their results in input order.

    Concurrency decreases as ``rows_each`` grows: one large action saturates the cores, and each needs disk space.
    """
    with ThreadPoolExecutor(
        max(1, min(MAX_CONCURRENT_ACTIONS, _CONCURRENT_ROWS // max(1, rows_each)))
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), argument)
            for argument in arguments
        ]
        return [future.result() for future in futures]
