"""Tests for splitting CSV files into records, using synthetic, deliberately malformed files."""

import csv
import io
import random

import pytest

from rentlens.defaults import RULES
from rentlens.session import configured
from rentlens.sources import csv_records, deliveries
from rentlens.sources.scratch import materialize
from rentlens.sources.tables import Table, load
from rentlens.streaming import listings
from rentlens.streaming.sinks import catch_up
from tests import brute_force
from tests.support import assert_same_rows, assert_same_table, rows_moved

FILE_NAME = "datos_scrape_caba20250901_080000.csv"
VALID_RECORD = '1,,,"two\nlines",,,1410,$,,,,,2025-09-01 08:00:00\n'


def read_in_splits(spark, input_dir, split_bytes: int, **options):
    """Read the CSV files as text, materializing them so the small splits apply only to this scan."""
    with configured(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        return materialize(
            csv_records.read_texts(spark, str(input_dir), "datos*.csv", **options)
        )


@pytest.mark.parametrize("small_file_bytes", [0, csv_records.SMALL_FILE_BYTES])
def test_parsing_matches_csv_module_for_arbitrary_quoting(
    spark, tmp_path, small_file_bytes
):
    rng, expected = random.Random(1), []
    for file_no in range(24):
        content = "".join(rng.choices([*'""",,\n\n\nañ', "\r\n", '""'], k=200))
        bom = "\N{BYTE ORDER MARK}" * (file_no % 2)
        (tmp_path / f"datos{file_no}.csv").write_bytes((bom + content).encode())
        records = list(filter(None, csv.reader(io.StringIO(content, newline=""))))
        expected += [(f"datos{file_no}.csv", record) for record in records[1:]]
    texts_df = read_in_splits(spark, tmp_path, 60, small_file_bytes=small_file_bytes)
    parsed_df = csv_records.split_records(texts_df).select(
        "file_name", csv_records.split_fields("record")
    )
    actual = [
        (name, [field or "" for field in fields])
        for name, fields in parsed_df.collect()
    ]
    assert_same_rows(actual, expected)


def test_small_and_large_file_readers_return_same_records(spark, awkward_dir, tmp_path):
    deliveries.unpack_deliveries(
        load(spark, awkward_dir, "snapshot_files"), str(tmp_path)
    )
    records_df = deliveries.read_deliveries(
        spark, str(tmp_path), small_file_bytes=1_000
    )
    assert_same_table(
        deliveries.valid_records(records_df),
        brute_force.parse_snapshot_files(awkward_dir)[0],
    )
    whole_file_df = deliveries.read_deliveries(spark, str(tmp_path))
    assert_same_rows(
        deliveries.invalid_records(records_df),
        deliveries.invalid_records(whole_file_df),
    )


def test_value_size_is_bounded_for_large_file_with_unclosed_quote(spark, tmp_path):
    (tmp_path / FILE_NAME).write_text(
        "header\n" + VALID_RECORD * 30_000 + '2,"stray\n' + "swallowed\n" * 90_000
    )
    with rows_moved(spark) as count_io_rows:
        texts_df = read_in_splits(spark, tmp_path, 400_000)
    assert (
        count_io_rows() == 2 * texts_df.count()
    ), "the file must not be read whole and then discarded"
    assert texts_df.selectExpr("max(length(text))").first()[0] < len(VALID_RECORD)
    records_df = csv_records.split_records(texts_df, max_record_bytes=1_000)
    valid_row, malformed_row = sorted(
        records_df.groupBy("too_long", "record").count().collect()
    )
    assert valid_row == (False, VALID_RECORD[:-1], 30_000)
    assert (
        malformed_row.too_long
        and malformed_row.record.startswith('2,"stray\n')
        and len(malformed_row.record) < 1_100
    )


def test_stream_ingests_large_file_and_quarantines_record_with_too_many_fields(
    spark, tmp_path
):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / FILE_NAME).write_text(
        "header\n" + VALID_RECORD * 30_000 + "," * 30_000
    )
    catch_up(
        spark,
        listings.clean_snapshots(spark, f"{tmp_path}/inbox", str(tmp_path), RULES),
    )
    clean_df = listings.cleaned_snapshots(spark, str(tmp_path))
    assert_same_rows(
        clean_df.groupBy("title", "price").count(), [("two\nlines", 1, 30_000)]
    )
    quarantine_df = Table(spark, f"{tmp_path}/quarantine").read()
    assert_same_rows(quarantine_df, [(FILE_NAME, "field_count", "," * 30_000)])
