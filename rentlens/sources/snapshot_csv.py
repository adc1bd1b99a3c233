"""Snapshot storage: one CSV output per run, and a manifest tracking each run's current output.

Each write goes to a new directory, `version=<name>/region=<region>/run=<timestamp>`, then appends
its runs to the `_runs` manifest. That single commit atomically replaces any number of runs.
Existing outputs are never modified or deleted, so a run can also be replaced by an empty result.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens import schemas
from rentlens.functions.dates import format_run_timestamp
from rentlens.operators.joins import materialized_lookup_join
from rentlens.schemas import BOOLEAN, INT, TEXT
from rentlens.session import configured, limit_file_listing_parallelism
from rentlens.sources.scratch import materialize
from rentlens.sources.small import collect_at_most
from rentlens.sources.tables import Commit, Table

OUTPUT = ("region", "run")

_RECORD = schemas.struct(
    region=TEXT, run=TEXT, has_rows=BOOLEAN, version=TEXT, write_no=INT
)
_MAX_VERSIONS = 1_000_000
# Escape quotes by doubling and allow multiline fields. A fixed `lineSep` keeps `\r` as data.
_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": True,
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_WRITE_OPTIONS = {
    **_OPTIONS,
    "maxRecordsPerFile": 500_000,
    # Tasks commit their own files in parallel. This is safe because retries write the same file
    # names, and a version is not read until it appears in the manifest.
    "mapreduce.fileoutputcommitter.algorithm.version": 2,
    "mapreduce.fileoutputcommitter.task.cleanup.enabled": True,
    # Skip the hidden checksum files on local disks: they make a CSV unreadable once it is edited.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
# Runs are small, but each creates a directory and a file, so even small partitions justify a task.
_SMALL_TASKS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}


def _runs_table(spark: SparkSession, base_dir: str) -> Table:
    return Table(spark, f"{base_dir}/_runs", _RECORD)


def _version_name(commit: Commit) -> str:
    return f"{commit.number:06d}-{commit.label}"


def _with_run(snapshots: DataFrame) -> DataFrame:
    run = format_run_timestamp("fecha_scrape").alias("run")
    return snapshots.select(*schemas.REGIONAL_SNAPSHOT.names, run)


def replace_runs(snapshots: DataFrame, runs: DataFrame, base_dir: str) -> None:
    """Atomically replace the output of `runs` with `snapshots`.

    `runs` must have one row per `region` and `run`, with a `has_rows` flag. Each task writes a
    file for every run in its partition, so `snapshots` should be partitioned by run.
    """
    spark = snapshots.sparkSession
    with _runs_table(spark, base_dir).transaction(
        uuid.uuid4().hex[:8], append=True
    ) as commit:
        version = _version_name(commit)
        writer = (
            _with_run(snapshots).write.partitionBy(*OUTPUT).options(**_WRITE_OPTIONS)
        )
        with configured(spark, _SMALL_TASKS):
            writer.csv(f"{base_dir}/version={version}")
        # Partition paths do not distinguish an empty string from null.
        entries = runs.selectExpr(
            "nullif(region, '')", "run", "has_rows", f"'{version}'", str(commit.number)
        )
        entries.toDF(*_RECORD.names).write.parquet(commit.path)


def write_snapshots(snapshots: DataFrame, base_dir: str) -> None:
    """Write the 13 snapshot columns, replacing only the runs present in `snapshots`.

    A run usually produces one file. Rebalancing splits a skewed run across tasks and files.
    """
    runs = (
        _with_run(snapshots)
        .select(*OUTPUT)
        .distinct()
        .withColumn("has_rows", F.lit(True))
    )
    replace_runs(snapshots.hint("rebalance", "region", "fecha_scrape"), runs, base_dir)


def list_committed_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return the `version`, `region`, `run` and `is_current` flag of every committed output.

    Superseded outputs are no longer needed by readers and can be deleted externally.
    """
    latest = F.max("write_no").over(Window.partitionBy(*OUTPUT))
    entries = (
        _runs_table(spark, base_dir)
        .read()
        .withColumn("is_current", F.col("write_no") == latest)
    )
    return entries.filter("has_rows").select("version", *OUTPUT, "is_current")


def read_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read all current snapshot rows with their region. Empty strings are read back as null.

    File listing skips fully superseded versions.
    """
    if not (last_commit := _runs_table(spark, base_dir).last()):
        raise FileNotFoundError(f"no snapshots have been written to {base_dir}")
    versions, superseded = {_version_name(last_commit)}, None
    if last_commit.number > 1:
        outputs = materialize(list_committed_outputs(spark, base_dir))
        active = outputs.filter("is_current").select("version").distinct()
        versions |= {
            row.version for row in collect_at_most(active, _MAX_VERSIONS, "versions")
        }
        superseded = (
            outputs.filter("NOT is_current").join(active, "version").drop("is_current")
        )

    schema = schemas.struct(*schemas.REGIONAL_SNAPSHOT, version=TEXT, run=TEXT)
    reader = spark.read.schema(schema).options(basePath=base_dir, **_OPTIONS)
    with limit_file_listing_parallelism(spark):
        df = reader.csv(
            [f"{base_dir}/version={version}" for version in sorted(versions)]
        )
    if superseded is not None:
        df = materialized_lookup_join(df, superseded, superseded.columns, "left_anti")
    return df.select(schemas.REGIONAL_SNAPSHOT.names)
