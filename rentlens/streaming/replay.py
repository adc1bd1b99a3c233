"""Backfill by replaying a stored table through a streaming job in arrival order."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rentlens.session import tuned_for_streams
from rentlens.sources import files
from rentlens.sources.scratch import scratch_folder, write_split


def with_batch_numbers(df: DataFrame, arrival_col: str, num_batches: int) -> DataFrame:
    """Add a zero-based `batch_no` that splits rows into roughly equal batches by `arrival_col`."""
    percentiles = [(i + 1) / num_batches for i in range(num_batches)]
    boundaries = df.agg(F.percentile_approx(arrival_col, percentiles)).scalar()
    batch_no = F.coalesce(
        F.array_size(F.filter("borders", lambda b: b < F.col(arrival_col))), F.lit(0)
    )
    return (
        df.withColumn("borders", boundaries)
        .withColumn("batch_no", batch_no)
        .drop("borders")
    )


def replay(
    df: DataFrame,
    arrival_col: str,
    job: Callable[[str], DataStreamWriter],
    num_batches: int = 3,
    lay_out: Callable[[DataFrame, str, str], None] = write_split,
) -> None:
    """Replay `df` through `job(inbox)` in roughly equal batches, ordered by `arrival_col`.

    All batches are staged in one parallel write, then moved into the input directory one at a time.
    """
    spark = df.sparkSession
    scratch_dir = scratch_folder(spark, "replay")
    staging = f"{scratch_dir}/staging"
    inbox = f"{scratch_dir}/inbox"
    lay_out(with_batch_numbers(df, arrival_col, num_batches), staging, "batch_no")

    files.make_folder(spark, inbox)
    with tuned_for_streams(spark):
        query = job(inbox).start()
        try:
            for batch_no in range(num_batches):
                if files.exists(spark, f"{staging}/batch_no={batch_no}"):
                    files.move(
                        spark,
                        f"{staging}/batch_no={batch_no}",
                        f"{inbox}/batch-{batch_no}",
                    )
                    query.processAllAvailable()
        finally:
            query.stop()
