"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rentlens.session import SKEW_JOIN_SETTINGS, configured, runs_locally
from rentlens.sources import files

_STAGE_SETTINGS = {
    **SKEW_JOIN_SETTINGS,
    # A stage's shuffle files are no longer needed once its table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not runs_locally(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rentlens-"))
    return sc.getCheckpointDir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created inside the block.

    Long-running jobs must wrap each step in a scope. Results must not be used after it exits.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under `spark.checkpoint.dir`.

    It lasts as long as the enclosing `scratch_scope`, or without one as long as the application.
    """
    path = f"{_shared_root(spark).rstrip('/')}/rentlens-{purpose}-{uuid.uuid4().hex}"
    if scope := _scope.get():
        scope.callback(files.reserve_path(spark, path))
        files.make_folder(spark, path)
    else:
        files.make_temporary_folder(spark, path)
    return path


def materialize(rows: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Write `rows` to a scratch Parquet table and return a DataFrame that reads it.

    This truncates the lineage and tolerates executor loss. Unlike a checkpoint, the table supports
    column pruning and gives the planner accurate size statistics. For the result to outlive a
    `scratch_scope`, pass a `scratch_dir` created before entering that scope.
    """
    spark = rows.sparkSession
    path = scratch_dir or scratch_folder(spark, "stage")
    with configured(spark, _STAGE_SETTINGS):
        rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def write_split(rows: DataFrame, path: str, partition_col: str) -> None:
    """Write a new Parquet dataset partitioned by a low-cardinality column.

    Each task keeps one writer open per partition value, which avoids Spark's pre-write sort.
    """
    with configured(rows.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": 6}):
        rows.write.parquet(path, partitionBy=partition_col)
