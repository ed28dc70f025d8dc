"""SparkSession setup for the CLI. Every job also accepts a caller-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from playlake.sources.files import size_in_bytes

INPUT_BYTES_PER_PARTITION = 256 * 2**20

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # No job depends on the session time zone, but ad-hoc SQL on the lake should be consistent with the jobs.
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # This threshold applies to the runtime size of a join side, never to an estimate.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # Streaming state spills to disk instead of filling the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A long-running stream would otherwise keep the checkpoints of all its micro-batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Loops and micro-batches repeat the same plans; these two settings let them reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    master: str | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, applying `conf_overrides` on top of `DEFAULT_SPARK_CONF`."""
    builder = SparkSession.builder.appName("playlake").config(
        map={**DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_shuffle_partitions(spark: SparkSession, path: str) -> None:
    """Set the initial shuffle partition count from the input size under `path`, unless already configured.

    Adaptive query execution coalesces small partitions but cannot add more.
    """
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if not (
        spark.conf.get(conf_key, None)
        or spark.conf.get("spark.sql.shuffle.partitions", None)
    ):
        num_partitions = size_in_bytes(spark, path) // INPUT_BYTES_PER_PARTITION
        spark.conf.set(
            conf_key, max(num_partitions, spark.sparkContext.defaultParallelism)
        )
