"""Test helpers for building small tables and comparing results."""

import itertools
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from rentlens import schemas


def create_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Dicts as a table: missing columns are null, and amounts may be plain numbers."""
    decimal_columns = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }
    records = [
        {
            k: Decimal(str(v)) if k in decimal_columns and v is not None else v
            for k, v in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given tables to `data_dir` as Parquet; all other tables are written empty."""
    for name, schema in schemas.SCHEMAS_BY_TABLE.items():
        pq.write_table(
            create_arrow_table(tables.get(name, ()), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str, **tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against `data_dir`, using `tables` to add or override tables."""
    with duckdb.connect() as conn:
        for name in schemas.SCHEMAS_BY_TABLE.keys() - tables.keys():
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        for name, table in tables.items():
            conn.register(name, table)
        return pa.table(conn.sql(sql))


def as_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns), strict=True))
    return [
        tuple(row.values()) if isinstance(row, Mapping) else tuple(row) for row in rows
    ]


def _sort_rows(rows: list[tuple], float_indices: set[int]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        column_order = sorted(range(len(row)), key=float_indices.__contains__)
        return [
            (row[i] is not None, row[i] if row[i] is not None else 0)
            for i in column_order
        ]

    return sorted(rows, key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = as_tuples(actual), as_tuples(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    float_indices = {
        i for row in actual for i, value in enumerate(row) if isinstance(value, float)
    }
    for actual_row, expected_row in zip(
        _sort_rows(actual, float_indices),
        _sort_rows(expected, float_indices),
        strict=True,
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, column types and rows match."""
    actual_schema = actual.schema.simpleString()
    expected_schema = from_arrow_schema(
        expected.schema, prefer_timestamp_ntz=True
    ).simpleString()
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(actual, expected)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Map each file under `directory` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_after(target: object, attribute: str, calls: int = 1) -> Iterator[None]:
    """Patch `target.attribute` to raise `Stopped` right after completing `calls` calls."""
    original = getattr(target, attribute)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == calls:
            raise Stopped(attribute)
        return result

    with mock.patch.object(target, attribute, wrapper):
        yield


@contextmanager
def own_stages(spark: SparkSession) -> Iterator[Callable[[], list]]:
    """Yield a function that returns metrics for stages run in this context since its last call.

    A job tag identifies the context's jobs, including those of any streaming queries it starts.
    """
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    seen_stage_ids = set()

    def get_new_stages() -> list:
        jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
        jvm_sc.listenerBus().waitUntilEmpty()
        jobs = filter(
            None,
            map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)),
        )
        stage_ids = {
            stage_id for job in jobs for stage_id in job.stageIds
        } - seen_stage_ids
        seen_stage_ids.update(stage_ids)
        return [
            jvm_sc.statusStore().lastStageAttempt(stage_id)
            for stage_id in stage_ids
            if tracker.getStageInfo(stage_id)
        ]

    sc.addJobTag(job_tag)
    try:
        yield get_new_stages
    finally:
        sc.removeJobTag(job_tag)


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that counts this context's file input and output rows since its last call."""
    with own_stages(spark) as get_new_stages:
        yield lambda: sum(
            stage.inputRecords() + stage.outputRecords() for stage in get_new_stages()
        )
