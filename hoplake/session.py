"""SparkSession setup with recommended defaults. The library also works with any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Split skewed join partitions even if that introduces an extra shuffle downstream.
SKEW_JOIN_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

_DEFAULT_CONF = {
    **SKEW_JOIN_CONF,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing the call site of every column expression triples the number of JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run compiles the same plans for every date, and they exceed the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, using the ``spark-submit`` master unless ``master`` is given."""
    builder = SparkSession.builder.appName("hoplake").config(
        map={**_DEFAULT_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def small_scan_partitions_conf(spark: SparkSession) -> dict[str, str]:
    """Return settings that shrink scan partitions for a job that filters by date, then shuffles.

    Spark splits a moderately sized input into one partition per core. Rows tend to be clustered by
    date, so the filter would skip all but one partition and leave a single core doing the work.
    """
    return {
        "spark.sql.files.minPartitionNum": str(
            4 * spark.sparkContext.defaultParallelism
        )
    }


def backlog_shuffle_conf(spark: SparkSession, num_dates: int) -> dict[str, str]:
    """Return settings that keep tasks in a multi-date shuffle no larger than for a single date.

    Using several tasks per date and core leaves memory for the aggregates that each task holds
    for all dates.
    """
    initial_partitions = num_dates * get_shuffle_partitions(spark)
    min_partitions = 4 * num_dates * spark.sparkContext.defaultParallelism
    return {
        "spark.sql.files.minPartitionNum": str(initial_partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            initial_partitions
        ),
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": str(min_partitions),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    }


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings without overriding any the user has already set."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
