"""Jobs that import delivered files and load snapshots into the raw and per-listing tables."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rentlens import schemas
from rentlens.functions.text import checksum
from rentlens.operators.history import (
    current_listings,
    merge_current_listings,
    price_history,
)
from rentlens.operators.snapshots import (
    conversion_failures,
    to_raw_listings_with_metrics,
)
from rentlens.sources import deliveries
from rentlens.sources.scratch import materialize, scratch_folder, write_split
from rentlens.sources.small import collect_at_most, create_small_dataframe
from rentlens.sources.tables import Commit, KeyedTable, Table

log = logging.getLogger(__name__)

_MAX_MONTHS = 12_000
_FAILURES_SCHEMA = "column_name string, given_values bigint, failed_values bigint"


def import_deliveries(spark: SparkSession, inbox: str, output: str) -> DataFrame:
    """Load delivered CSV files into the `snapshots` table, and invalid records into `quarantine`."""
    records = materialize(deliveries.read_deliveries(spark, inbox))
    Table(spark, f"{output}/quarantine").replace(deliveries.invalid_records(records))
    return Table(spark, f"{output}/snapshots").replace(
        deliveries.valid_records(records)
    )


def load_raw_table(snapshots: DataFrame, output: str, label: str = "full") -> DataFrame:
    """Replace the table `raw` by the snapshots, and count lost values in `conversion_failures`."""
    spark = snapshots.sparkSession
    schemas.require_schema(snapshots.schema, schemas.SNAPSHOT, allow_extra=True)
    raw_table = Table(spark, f"{output}/raw", schemas.RAW_LISTINGS)
    observation = Observation()
    with raw_table.transaction(label) as commit:
        to_raw_listings_with_metrics(snapshots, observation).write.parquet(commit.path)
        failures = conversion_failures(observation)
        report = create_small_dataframe(spark, failures, _FAILURES_SCHEMA).coalesce(1)
        Table(spark, f"{output}/conversion_failures").replace(report)
    for column, input_count, failed_count in failures:
        log.info(
            "%s: %d of %d values could not be converted",
            column,
            failed_count,
            input_count,
        )
    return raw_table.read()


def publish_price_history(snapshots: DataFrame, target: str) -> DataFrame:
    """Overwrite the price history table at `target`."""
    return Table(snapshots.sparkSession, target).replace(price_history(snapshots))


def current_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table under `output` that holds one current row per listing."""
    path = f"{output}/current"
    schema = schemas.CURRENT_LISTINGS
    return KeyedTable(spark, path, schema, ["id"], merge=merge_current_listings)


def merge_batch(batch: DataFrame, output: str, label: str) -> None:
    """Upsert snapshot rows into the `current` table, and append rows with a null id to `quarantine`.

    Only listings in the batch are written, and only quarantine commits with overlapping load dates
    are read.
    """
    spark = batch.sparkSession
    null_id_rows = batch.filter("id IS NULL")
    quarantine = Table(spark, f"{output}/quarantine", batch.schema)
    date_range = null_id_rows.selectExpr("date(min(loaded_at))", "date(max(loaded_at))")
    start_date, end_date = map(str, date_range.first())

    def overlaps_date_range(commit: Commit) -> bool:
        commit_start, commit_end, _ = commit.label.split("_", 2)
        return commit_start <= end_date and start_date <= commit_end

    quarantine.append(
        null_id_rows.exceptAll(quarantine.read(overlaps_date_range)),
        f"{start_date}_{end_date}_{label}",
    )
    current_table(spark, output).upsert(current_listings(batch), label)


def upsert_current_listings(snapshots: DataFrame, output: str) -> DataFrame:
    """Upsert one current row per listing, in monthly batches by `loaded_at`, oldest first.

    A restart skips months that are already merged, unless their rows have changed since.
    """
    spark = snapshots.sparkSession
    target_table = current_table(spark, output)
    with_month = snapshots.withColumn(
        "month", F.expr("trunc(date(loaded_at), 'month')")
    )
    batch_checksum = checksum(*snapshots.columns)
    batches = with_month.groupBy("month").agg(
        F.concat_ws("_", "month", F.count("*"), batch_checksum)
    )
    merged_labels = target_table.log.labels()
    months = sorted(collect_at_most(batches, _MAX_MONTHS, "months"))
    pending_batches = [
        (month, label) for month, label in months if label not in merged_labels
    ]
    if pending_batches:
        # Stage pending rows partitioned by month to avoid a full scan of the input per month.
        staging_dir = f"{scratch_folder(spark, 'months')}/rows"
        is_pending = F.col("month").isin([month for month, _ in pending_batches])
        write_split(with_month.filter(is_pending), staging_dir, "month")
        for month, label in pending_batches:
            batch = spark.read.schema(snapshots.schema).parquet(
                f"{staging_dir}/month={month}"
            )
            merge_batch(batch, output, label)
    return target_table.read()
