"""Ingest crawlers' snapshot CSV files, which may be truncated, hand-edited or Windows-formatted."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rentlens import schemas
from rentlens.functions.text import first_match, parse_digits
from rentlens.sources import csv_records, files

# Delivery files are named <prefix><region><suffix>; each 0 in the suffix stands for a digit.
_PREFIX = "datos_scrape_"
_SUFFIX = "00000000_000000.csv"
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{6})?\z"
_FIELDS = schemas.SNAPSHOT.names
_FILE_NAME_GLOB = f"{_PREFIX}?*{_SUFFIX.replace('0', '[0-9]')}"

QUARANTINE_SCHEMA = schemas.struct(
    file_name=schemas.TEXT, reason=schemas.TEXT, record=schemas.TEXT
)


def unpack_deliveries(stored_files: DataFrame, folder: str, *partition_by: str) -> None:
    """Write each row's `content` to its `file_name`, optionally in `column=value` subfolders.

    Spark's writers cannot set file names, so tasks write through Arrow's file systems. Each file
    is written to a temporary path and moved once complete, which makes task retries idempotent.
    """
    spark = stored_files.sparkSession
    files.make_folder(spark, folder)
    uri = re.sub("^s3a:", "s3:", files.qualified_uri(spark, folder))

    def write_files(rows: Iterator[Row]) -> None:
        fs, root = FileSystem.from_uri(uri)
        for row in rows:
            parent = posixpath.join(
                root, *(f"{name}={row[name]}" for name in partition_by)
            )
            temp_path = f"{parent}/_{uuid.uuid4().hex}"
            fs.create_dir(parent)
            with fs.open_output_stream(temp_path) as file:
                file.write(row.content.encode())
            fs.move(temp_path, f"{parent}/{quote(row.file_name, safe='')}")

    delivery_files = stored_files.filter(F.col("file_name").startswith(_PREFIX))
    delivery_files.select("file_name", "content", *partition_by).foreachPartition(
        write_files
    )


def read_delivery_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the files arriving in a folder. Pass each micro-batch to `parse_delivery_records`."""
    return csv_records.read_texts(spark, folder, _FILE_NAME_GLOB, streaming=True)


def read_deliveries(
    spark: SparkSession,
    folder: str,
    small_file_bytes: int = csv_records.SMALL_FILE_BYTES,
) -> DataFrame:
    """Read and parse the `datos_scrape_<region><yyyyMMdd_HHmmss>.csv` files in a folder.

    Files larger than `small_file_bytes` are split across tasks and never loaded as a single value.
    See `parse_delivery_records` for the output columns.
    """
    return parse_delivery_records(
        csv_records.read_texts(spark, folder, _FILE_NAME_GLOB, False, small_file_bytes)
    )


def parse_delivery_records(texts: DataFrame) -> DataFrame:
    """Parse each non-header record into typed columns, adding its `file_name` and `region`.

    Invalid records also have their first validation error in `reason` and raw text in `record`.
    Use `valid_records` and `invalid_records` to separate them.
    """
    # Decode twice: `unpack_deliveries` URL-encodes the name, and Spark encodes it again.
    file_name = _unescape(_unescape(F.col("file_name")))
    region_expr = f"substr(left(file_name, length(file_name) - {len(_SUFFIX)}), {len(_PREFIX) + 1})"
    records = csv_records.split_records(texts).withColumn("file_name", file_name)
    return _validate(records.withColumn("region", F.expr(region_expr)))


def _unescape(name: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


def _validate(records: DataFrame) -> DataFrame:
    typed_cols = {
        "precio": parse_digits("precio"),
        "expensas": parse_digits("expensas"),
        "superficie": first_match("superficie", r"\A[0-9]+(\.[0-9]+)?\z").cast(
            "double"
        ),
        "dormitorios": parse_digits("dormitorios"),
        "ambientes": parse_digits("ambientes"),
        "fecha_scrape": first_match("fecha_scrape", _TIMESTAMP_PATTERN).try_cast(
            schemas.LOCAL_TIME
        ),
    }
    parse_error_cases = " ".join(
        f"WHEN {name} IS NULL AND text.{name} IS NOT NULL THEN 'bad_{name}'"
        for name in typed_cols
    )
    reason_expr = f"""CASE
        WHEN too_long THEN 'too_long'
        WHEN size(fields) <> {len(_FIELDS)} THEN 'field_count' {parse_error_cases}
        WHEN fecha_scrape IS NULL THEN 'bad_fecha_scrape'
    END"""
    return (
        records.withColumn("fields", csv_records.split_fields("record"))
        .withColumns(
            {name: F.get("fields", index) for index, name in enumerate(_FIELDS)}
        )
        .withColumns({"text": F.struct(*_FIELDS), **typed_cols})
        .withColumn("reason", F.expr(reason_expr))
        .withColumn("record", F.when(F.isnotnull("reason"), F.col("record")))
        .selectExpr(*schemas.REGIONAL_SNAPSHOT.names, *QUARANTINE_SCHEMA.names)
    )


def valid_records(records: DataFrame) -> DataFrame:
    """Return the records that passed validation as snapshot rows with their region."""
    return records.filter("reason IS NULL").drop(*QUARANTINE_SCHEMA.names)


def invalid_records(records: DataFrame) -> DataFrame:
    """Return the file name, reason and raw text of each record that failed validation."""
    return records.filter("reason IS NOT NULL").select(QUARANTINE_SCHEMA.names)


def delivery_quality(records: DataFrame) -> DataFrame:
    """Count records and files per region and `outcome` (`good` or the failure reason)."""
    counts_per_file = (
        records.fillna("good", "reason")
        .groupBy("file_name", "region", "reason")
        .count()
    )
    return counts_per_file.groupBy("region", F.col("reason").alias("outcome")).agg(
        F.sum("count").alias("records"),
        F.count("*").alias("files"),
        F.min("file_name").alias("example_file"),
    )
