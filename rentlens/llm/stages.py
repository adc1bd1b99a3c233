"""Run corpus stages with persistent checkpoints, so that an interrupted job can resume."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rentlens.llm.queries import read
from rentlens.sources.small import create_small_dataframe
from rentlens.sources.tables import Table, fingerprint, table_path

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_INPUT_TABLES = ("documents", "labels")
_REPORT_SCHEMA = "stage string, rows_in bigint, rows_out bigint, reused boolean"


def _input_version(spark: SparkSession, data_dir: str) -> int:
    """Hash the input files' paths, sizes and modification times without opening the files."""
    paths = [table_path(data_dir, name) for name in _INPUT_TABLES]
    input_files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return input_files.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], data_dir: str, output: str
) -> DataFrame:
    """Run named stages on the `documents` in `data_dir`, and report input and output row counts.

    Each stage's result is stored as the `Table` at `<output>/<name>`, labelled with a fingerprint
    of its input version. A rerun skips completed stages and reports them as `reused`, unless
    `documents` or `labels` have changed. Changes to code or vocabulary files are not detected and
    require a new `output`.
    """
    docs = read(spark, data_dir)
    upstream_version = _input_version(spark, data_dir)
    report = []
    n_rows = docs.count()
    for name, stage in stages:
        table = Table(spark, f"{output}/{name}")
        label = fingerprint(upstream_version)
        if not (reused := table.is_at(label)):
            table.replace(stage(spark, docs, data_dir), label)
        docs = table.read()
        upstream_version = table.last()
        rows_in, n_rows = n_rows, docs.count()
        log.info(
            "%s %s: %d rows in, %d out",
            "reused" if reused else "ran",
            name,
            rows_in,
            n_rows,
        )
        report.append((name, rows_in, n_rows, reused))
    return create_small_dataframe(spark, report, _REPORT_SCHEMA)
