"""Storage and compaction of loaded snapshots, with one table per scrape month."""

import logging
from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens import schemas
from rentlens.operators.joins import materialized_lookup_join
from rentlens.sources import files
from rentlens.sources.scratch import scratch_folder, write_split
from rentlens.sources.small import create_small_dataframe
from rentlens.sources.tables import Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20
_RUN = ("region", "fecha_scrape")
_COMPACTED = "compacted"
_REPORT_SCHEMA = "month string, rows_before bigint, files_before int, rows_after bigint, files_after int"
_EXPIRED_FILES_SCHEMA = (
    "month string, expired_bytes bigint, expired_folders array<string>"
)


def _batch_marker_path(month_table: Table, label: str) -> str:
    """Return the path of the empty marker file that records a batch after its directory expires."""
    return f"{month_table.path}/_received/{label}"


class SnapshotStore:
    """Snapshot rows partitioned into one `Table` per month, under `<path>/month=<yyyy-MM>`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._tables: dict[str, Table] = {}

    def _months(self, base_dir: str) -> dict[str, Table]:
        """Return the store's table for each month partition found in `base_dir`."""
        months = [
            p.rpartition("=")[2]
            for p in files.glob_paths(self.spark, f"{base_dir}/month=*")
        ]
        for month in months - self._tables.keys():
            path = f"{self.path}/month={month}"
            self._tables[month] = Table(self.spark, path, schemas.SNAPSHOT_ROWS)
        return {month: self._tables[month] for month in months}

    def _file_sizes(self, table: Table) -> list[int]:
        return [
            size
            for c in table.current()
            for size in files.parquet_file_sizes(self.spark, c.path)
        ]

    def append(self, batch: DataFrame, label: str) -> None:
        """Append a batch idempotently, skipping months that have already received its label."""
        schemas.require_schema(batch.schema, schemas.SNAPSHOT_ROWS)
        staging_dir = f"{scratch_folder(self.spark, 'months')}/rows"
        month_col = F.expr("substring_index(string(fecha_scrape), '-', 2)")
        write_split(batch.withColumn("month", month_col), staging_dir, "month")
        for month, table in self._months(staging_dir).items():
            if not files.exists(self.spark, _batch_marker_path(table, label)):
                month_df = self.spark.read.schema(table.schema).parquet(
                    f"{staging_dir}/month={month}"
                )
                table.append(month_df, label)

    def read(self) -> DataFrame:
        """Read the currently committed rows of all months."""
        paths = [
            c.path
            for table in self._months(self.path).values()
            for c in table.current()
        ]
        if not paths:
            return create_small_dataframe(self.spark, [], schemas.SNAPSHOT_ROWS)
        return self.spark.read.schema(schemas.SNAPSHOT_ROWS).parquet(*paths)

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
        """Compact the months that have new rows, and report row and file counts for every month.

        If a run was loaded more than once, only its latest load is kept. Output files are
        range-partitioned by scrape time and hold about `file_bytes` each. Each month is rewritten
        atomically.
        """
        report = []
        for month, table in self._months(self.path).items():
            month_df = table.read()
            file_sizes = self._file_sizes(table)
            counts_before = counts_after = month_df.count(), len(file_sizes)
            if not table.is_at(_COMPACTED):
                latest_loads = month_df.groupBy(*_RUN).agg(
                    F.max("loaded_at").alias("loaded_at")
                )
                deduplicated = materialized_lookup_join(
                    month_df, latest_loads, latest_loads.columns, "inner"
                )
                n_files = ceil(sum(file_sizes) / file_bytes)
                compacted = deduplicated.repartitionByRange(
                    n_files, "fecha_scrape", "region", "id"
                )
                counts_after = table.replace(compacted, _COMPACTED).count(), len(
                    self._file_sizes(table)
                )
            report.append((month, *counts_before, *counts_after))
        return create_small_dataframe(self.spark, report, _REPORT_SCHEMA)

    def expire(self, keep: int = 0) -> list[str]:
        """Run `Table.expire` on every month, then log and return the paths to delete externally."""
        expired_paths = []
        for table in self._months(self.path).values():
            for label in {commit.label for commit in table.superseded(keep)} - {
                _COMPACTED
            }:
                if not files.exists(self.spark, _batch_marker_path(table, label)):
                    files.touch(self.spark, _batch_marker_path(table, label))
            expired_paths += table.expire(keep)
        for path in expired_paths:
            log.info("expired, and safe to delete: %s", path)
        return expired_paths

    def describe(self, expired_paths: Sequence[str]) -> DataFrame:
        """Group the paths returned by `expire` by month, with their total size in bytes."""
        report = []
        for month in self._months(self.path):
            month_paths = [path for path in expired_paths if f"/month={month}/" in path]
            file_sizes = (
                size
                for path in month_paths
                for size in files.parquet_file_sizes(self.spark, path)
            )
            report.append((month, sum(file_sizes), month_paths))
        return create_small_dataframe(self.spark, report, _EXPIRED_FILES_SCHEMA)
