"""Streaming file sources and exactly-once micro-batch sinks.

Jobs return a `DataStreamWriter`. Pass it to `follow` to run continuously, or to `catch_up` for
scheduled runs. The checkpoint is stored in the job's output directory, so a restarted job always
resumes where it stopped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rentlens.session import tuned_for_streams
from rentlens.sources.files import FILES_OF_ANY_AGE
from rentlens.sources.scratch import scratch_scope
from rentlens.sources.tables import KeyedTable, Table

_BATCH = "batch"
_EXPIRY_INTERVAL_BATCHES = 100


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: StructType
) -> DataFrame:
    """Read Parquet files from a directory and its subdirectories as a stream."""
    reader = spark.readStream.options(recursiveFileLookup=True, **FILES_OF_ANY_AGE)
    return reader.schema(schema).parquet(input_dir)


def previous_batch_labels(label: str, count: int) -> list[str]:
    """Return the labels of the `count` batches immediately preceding `label`."""
    batch_id = int(label.removeprefix(_BATCH))
    return [
        f"{_BATCH}{previous_id}" for previous_id in range(batch_id - count, batch_id)
    ]


def once_per_batch(
    stream_df: DataFrame,
    output: str,
    commit_table: Table,
    write_batch: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Call `write_batch(batch_df, label)` for each micro-batch not yet committed to `commit_table`.

    Spark replays the in-flight batch after a restart. `write_batch` must commit to `commit_table`
    last, under the batch label, and must be idempotent up to that commit. Its scratch tables are
    scoped to a single batch. A running stream periodically expires the parts of `commit_table`
    that it has written and superseded twice.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"{_BATCH}{batch_id}"
        if commit_table.last(label):
            # The state of a stateful stream advances only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_scope():
                write_batch(batch_df, label)
            if batch_id % _EXPIRY_INTERVAL_BATCHES == _EXPIRY_INTERVAL_BATCHES - 1:
                commit_table.expire(keep=1)

    writer = stream_df.writeStream.option("checkpointLocation", f"{output}/checkpoint")
    return writer.outputMode("update").foreachBatch(process_batch)


def upsert_into(
    updates_df: DataFrame, output: str, table: KeyedTable
) -> DataStreamWriter:
    """Upsert a streaming aggregate into `table`, writing only the groups changed by each batch."""
    return once_per_batch(updates_df, output, table.log, table.upsert)


def catch_up(spark: SparkSession, job: DataStreamWriter) -> None:
    """Process all currently available data, then stop."""
    with tuned_for_streams(spark):
        job.trigger(availableNow=True).start().awaitTermination()


def follow(
    spark: SparkSession, job: DataStreamWriter, trigger_interval: str = "1 minute"
) -> None:
    """Process new data at a fixed trigger interval until the job is stopped."""
    with tuned_for_streams(spark):
        job.trigger(processingTime=trigger_interval).start().awaitTermination()
