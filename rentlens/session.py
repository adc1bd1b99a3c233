"""Spark session configuration."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Whole-stage codegen fuses row-level cleaning into a method too large for the JVM to JIT-compile,
# which then runs at less than half speed. This limit makes Spark split up the generated code.
_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
# Split skewed join partitions even if that adds a shuffle for the next stage.
SKEW_JOIN_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
SETTINGS = {
    **_CODEGEN_SETTINGS,
    **SKEW_JOIN_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Stored pages decompress to about 20x their size, so scans need small input splits.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "512k",
    # Jobs build many large plans, so avoid the overhead of capturing expression call sites,
    # rendering detailed plans for the Spark UI and maintaining a class loader per session.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
}
_STREAM_SETTINGS = {
    **_CODEGEN_SETTINGS,
    **SKEW_JOIN_SETTINGS,
    # Streaming state has one entry per listing, so keep it off the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No output waits on a watermark, so state eviction can wait for the next non-empty micro-batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def get_or_create_session(app_name: str = "rentlens") -> SparkSession:
    """Return the active session or create one. The cluster sets master, memory and parallelism."""
    active = SparkSession.getActiveSession()
    return (
        active
        or SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()
    )


def runs_locally(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def limit_file_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to one task per core instead of one per path."""
    num_cores = spark.sparkContext.defaultParallelism
    return configured(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores}
    )


@contextmanager
def tuned_for_streams(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply this library's streaming settings, however the session was created.

    Every state partition commits files in every micro-batch, and Spark never coalesces state
    partitions, so local mode uses one per core.
    """
    num_cores = spark.sparkContext.defaultParallelism
    shuffle_settings = (
        {"spark.sql.shuffle.partitions": num_cores} if runs_locally(spark) else {}
    )
    with limit_file_listing_parallelism(spark), configured(
        spark, _STREAM_SETTINGS | shuffle_settings
    ):
        yield
