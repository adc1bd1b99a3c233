"""Two-tier state for streams that run indefinitely and accept arbitrarily late data.

Recent keys live in Spark's state store, where each batch accesses only its own keys, until the
watermark evicts them. Late rows are not dropped: the job receives them without state and looks up
their keys in an on-disk `StreamHistory`. The watermark delay (`horizon`) therefore affects only
performance, never results.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rentlens import schemas
from rentlens.operators.joins import lookup_join
from rentlens.session import configured
from rentlens.sources import files
from rentlens.sources.scratch import materialize
from rentlens.sources.small import collect_at_most, create_small_dataframe
from rentlens.sources.tables import Table
from rentlens.streaming.sinks import previous_batch_labels, once_per_batch

HORIZON = "7 days"

_MAX_DAYS = 366_000
_MAX_PUSHED_TIMES = 1_000
# Spark disables AQE for stateful streams. Once the batch is materialized the plan is stateless,
# and downstream steps need AQE to split skewed keys and coalesce small partitions and files.
_ADAPTIVE = {"spark.sql.adaptive.enabled": "true"}


def aggregate_with_watermark(
    rows: DataFrame, key: Sequence[str], time: str, horizon: str, agg_expr: Column
) -> DataFrame:
    """Return a stream of each `key` updated by a batch, with its running aggregate as `state`.

    `time` must be a key column. Keys more than `horizon` behind the latest event time are omitted.
    """
    return (
        rows.withColumn("event_time", F.to_timestamp(time))
        .withWatermark("event_time", horizon)
        .groupBy(*key, "event_time")
        .agg(agg_expr.alias("state"))
        .drop("event_time")
    )


def once_per_batch_with_state(
    rows: DataFrame,
    state: DataFrame,
    output: str,
    last_table: Table,
    write_batch: Callable[[DataFrame, DataFrame, str], None],
) -> DataStreamWriter:
    """Run `once_per_batch` on both streams, calling `write_batch(rows, state, label)` per batch."""

    def split_and_write(batch: DataFrame, label: str) -> None:
        staged = materialize(batch)
        input_rows = staged.filter("state IS NULL").select(rows.columns)
        with configured(batch.sparkSession, _ADAPTIVE):
            write_batch(
                input_rows,
                staged.filter("state IS NOT NULL").select(state.columns),
                label,
            )

    combined = rows.unionByName(state, allowMissingColumns=True)
    return once_per_batch(combined, output, last_table, split_and_write)


class StreamHistory:
    """A stream's stored rows, partitioned by event day and batch and sorted by the `time` column."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, time: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        # Spark supports Parquet predicate pushdown for strings, but not for TIMESTAMP_NTZ.
        self.stamp = F.col(time).cast("string").alias("stamp")
        self.day = F.substring_index(self.stamp, " ", 1).alias("day")

    def add(self, rows: DataFrame, label: str) -> None:
        """Append a batch to the history. Appending it again after a restart is safe."""
        stamped = rows.select(
            *self.schema.names, self.stamp, self.day, F.lit(label).alias("batch")
        )
        ordered = stamped.hint("rebalance", "day").sortWithinPartitions(
            "day", "batch", "stamp"
        )
        ordered.write.parquet(self.folder, mode="append", partitionBy=["day", "batch"])

    def before(self, label: str, keys: DataFrame, last: int | None = None) -> DataFrame:
        """Return rows matching `keys` from all earlier batches, or only the `last` most recent.

        The result may contain duplicates. Only the keys' day partitions are listed. For up to
        `_MAX_PUSHED_TIMES` distinct timestamps, predicate pushdown also skips Parquet pages.
        """
        timestamps = keys.select(self.stamp, self.day).distinct()
        collected = timestamps.limit(_MAX_PUSHED_TIMES + 1).collect()
        if len(collected) <= _MAX_PUSHED_TIMES:
            time_filter = F.col("stamp").isin([row.stamp for row in collected])
        else:
            time_filter = F.lit(True)
            collected = collect_at_most(
                timestamps.select("day").distinct(), _MAX_DAYS, "days in a batch"
            )
        days = ",".join({row.day for row in collected})
        batches = ",".join(previous_batch_labels(label, last)) if last else "*"
        pattern = f"{self.folder}/day={{{days}}}/batch={{{batches}}}"
        paths = files.glob_paths(self.spark, pattern) if days else []
        if not (paths := [path for path in paths if not path.endswith(f"={label}")]):
            return create_small_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(
            schemas.struct(*self.schema, stamp=schemas.TEXT)
        )
        prior_rows = reader.parquet(*paths).filter(time_filter).drop("stamp")
        return lookup_join(prior_rows, keys.distinct(), keys.columns, "left_semi")
