import math
import random
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from rentlens import schemas
from rentlens.operators.snapshots import union_regions
from rentlens.plans import loading
from rentlens.queries import snapshots_sql
from rentlens.session import configured
from rentlens.sources import snapshot_csv
from rentlens.sources.tables import Table, load
from tests.support import (
    Stopped,
    assert_same_rows,
    get_file_mtimes,
    create_df,
    rows_moved,
    run_sql,
    stop_after,
)

HEADER = ",".join(schemas.SNAPSHOT.names)
SCRAPED_AT = datetime(2025, 9, 7, 0, 30, 0, 1)


def test_quarantine_stores_file_name_reason_and_record(spark, tmp_path):
    # These records are intentionally malformed.
    bad_records = {
        "2,cut": "field_count",
        "3,,,,,,a convenir,,,,,,2025-09-01 08:00:00": "bad_precio",
        '4,,,,,,,,,"43,5",,,2025-09-01 08:00:00': "bad_superficie",
        "5,,,,,,,,,,,,2025-02-30 08:00:00": "bad_fecha_scrape",
        "6,,,,,,,,,,,,": "bad_fecha_scrape",
    }
    snapshot_file = "datos_scrape_lomas_de_zamora20250901_080000.csv"
    (tmp_path / "inbox").mkdir()
    lines = [HEADER, "1,,,,,,,,,,,,2025-09-01 08:00:00", *bad_records]
    for file_name in (snapshot_file, "notes.csv"):
        (tmp_path / "inbox" / file_name).write_text("\n".join(lines))
    valid_df = loading.import_deliveries(spark, f"{tmp_path}/inbox", str(tmp_path))
    assert_same_rows(valid_df.select("id", "region"), [("1", "lomas_de_zamora")])
    quarantine_df = Table(spark, f"{tmp_path}/quarantine").read()
    assert_same_rows(
        quarantine_df,
        [(snapshot_file, reason, record) for record, reason in bad_records.items()],
    )


def test_import_tolerates_oversized_records_and_leading_blank_lines(spark, tmp_path):
    # Both records are intentionally oversized; only the first is malformed.
    wide_record = "," * 300_000
    valid_record = '1,"' + '""x\n' * 50_000 + '",,,,,,,,,,,2025-09-01 08:00:00'
    (tmp_path / "inbox").mkdir()
    content = "\r\n".join(
        [
            "\N{BYTE ORDER MARK}",
            "",
            HEADER,
            valid_record,
            wide_record,
            "",
            valid_record,
            "",
        ]
    )
    (tmp_path / "inbox/datos_scrape_caba20250901_080000.csv").write_bytes(
        content.encode()
    )
    loaded_df = loading.import_deliveries(spark, f"{tmp_path}/inbox", str(tmp_path))
    assert_same_rows(loaded_df.select("id", "link"), [("1", '"x\n' * 50_000)] * 2)
    quarantine_df = Table(spark, f"{tmp_path}/quarantine").read()
    assert_same_rows(
        quarantine_df.select("reason", "record"), [("field_count", wide_record)]
    )


def test_runs_in_same_second_do_not_overwrite_each_other(spark, tmp_path):
    timestamps = [SCRAPED_AT.replace(microsecond=micros) for micros in (0, 5, 500_000)]
    for run_ts in timestamps:
        run_df = create_df(
            spark,
            [{"fecha_scrape": run_ts, "region": "caba"}],
            schemas.REGIONAL_SNAPSHOT,
        )
        snapshot_csv.write_snapshots(run_df, str(tmp_path))
    written_df = snapshot_csv.read_snapshots(spark, str(tmp_path))
    assert_same_rows(written_df.select("fecha_scrape"), zip(timestamps))


def test_csv_round_trip_preserves_special_characters_and_is_idempotent(spark, tmp_path):
    rng = random.Random(1)
    tokens = [
        *'",\\\r\n\t #\0ñ🏡\N{BYTE ORDER MARK}\N{LINE SEPARATOR}',
        "\r\n",
        '""',
        "null",
    ]
    text_columns = [
        field.name for field in schemas.SNAPSHOT if field.dataType == schemas.TEXT
    ]
    rows = [
        {
            name: "".join(rng.choices(tokens, k=rng.randint(1, 4)))
            for name in text_columns
        }
        | {"fecha_scrape": SCRAPED_AT, "region": "007", "superficie": rng.random()}
        for _ in range(2_000)
    ]
    snapshots_df = create_df(spark, rows, schemas.REGIONAL_SNAPSHOT)
    for _ in range(2):
        snapshot_csv.write_snapshots(snapshots_df, str(tmp_path))
    assert_same_rows(snapshot_csv.read_snapshots(spark, str(tmp_path)), snapshots_df)


def test_write_replaces_runs_atomically_without_deleting_files(spark, tmp_path):
    def write_listing(listing_id: str, *regions: str | None) -> None:
        rows = [
            {"id": listing_id, "region": region, "fecha_scrape": SCRAPED_AT}
            for region in regions
        ]
        snapshot_csv.write_snapshots(
            create_df(spark, rows, schemas.REGIONAL_SNAPSHOT), str(tmp_path)
        )

    def read_listings():
        return snapshot_csv.read_snapshots(spark, str(tmp_path)).select("region", "id")

    with pytest.raises(FileNotFoundError, match="no snapshots"):
        read_listings()
    write_listing("old", "caba", "a/b %41", None)
    initial_df = read_listings()
    initial_mtimes = get_file_mtimes(tmp_path)
    with stop_after(DataFrameWriter, "csv"), pytest.raises(Stopped):
        write_listing("lost", "caba", "lanus")
    assert_same_rows(read_listings(), initial_df)

    write_listing("new", "a/b %41", None)
    assert_same_rows(
        read_listings(), [("caba", "old"), ("a/b %41", "new"), (None, "new")]
    )
    assert initial_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert (
        snapshot_csv.list_committed_outputs(spark, str(tmp_path))
        .filter("NOT is_current")
        .count()
        == 2
    )


def test_large_run_is_written_by_multiple_tasks(spark, tmp_path):
    rows = [
        {"id": str(n), "fecha_scrape": SCRAPED_AT, "region": "caba"}
        for n in range(20_000)
    ]
    snapshots_df = create_df(spark, rows, schemas.REGIONAL_SNAPSHOT)
    snapshots_df.repartition(8).write.parquet(f"{tmp_path}/rows")
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}):
        snapshot_csv.write_snapshots(
            spark.read.parquet(f"{tmp_path}/rows"), f"{tmp_path}/csv"
        )
    assert (
        len(list(tmp_path.glob("csv/*/region=caba/run=20250907_003000_000001/*.csv")))
        > 1
    )
    assert_same_rows(
        snapshot_csv.read_snapshots(spark, f"{tmp_path}/csv"), snapshots_df
    )


def test_raw_load_overwrites_table_and_counts_conversion_failures(spark, tmp_path):
    rows = [
        {"id": "emp-1", "precio": 10**17},
        {"id": "007", "superficie": math.nan, "precio": 5},
    ]
    snapshots_df = create_df(spark, rows, schemas.SNAPSHOT)
    loading.load_raw_table(union_regions(snapshots_df, snapshots_df), str(tmp_path))
    loading.load_raw_table(snapshots_df, str(tmp_path))
    raw_df = Table(spark, f"{tmp_path}/raw").read()
    assert_same_rows(raw_df.select("id", "price"), [(None, None), (7, 5)])
    failures_df = (
        Table(spark, f"{tmp_path}/conversion_failures")
        .read()
        .filter("given_values > 0")
    )
    assert_same_rows(failures_df, [("id", 2, 1), ("price", 2, 1), ("surface_m2", 1, 1)])


def test_raw_load_raises_on_schema_mismatch(spark, tmp_path):
    with pytest.raises(schemas.SchemaMismatch, match="precio"):
        loading.load_raw_table(
            create_df(spark, [], schemas.RAW_LISTINGS), str(tmp_path)
        )


def test_upsert_resumes_after_failure_and_is_idempotent(spark, awkward_dir, tmp_path):
    source_df = load(spark, awkward_dir, "snapshot_rows")
    output_dir = str(tmp_path)
    expected = run_sql(snapshots_sql.UPSERT_CURRENT_LISTINGS, awkward_dir)
    target_table = loading.current_table(spark, output_dir)
    with stop_after(Table, "append", calls=3), pytest.raises(Stopped):
        loading.upsert_current_listings(source_df, output_dir)
    initial_commits = target_table.log.commits()
    assert len(initial_commits) == 2 and not target_table.read().isEmpty()

    assert_same_rows(loading.upsert_current_listings(source_df, output_dir), expected)
    commits = target_table.log.commits()
    assert commits[:2] == initial_commits and len(target_table.log.labels()) == len(
        commits
    )
    assert_same_rows(
        Table(spark, f"{output_dir}/quarantine").read(), source_df.filter("id IS NULL")
    )
    mtimes_before = get_file_mtimes(tmp_path)
    loading.upsert_current_listings(source_df, output_dir)
    assert get_file_mtimes(tmp_path) == mtimes_before

    loading.merge_batch(
        source_df.filter("month(fecha_scrape) = 9"), output_dir, "replayed"
    )
    assert_same_rows(target_table.read(), expected)


def test_upsert_merges_late_rows_for_processed_month(spark, tmp_path):
    def make_snapshot_row(listing_id, day, price):
        timestamp = datetime(2025, 9, day)
        return dict(
            id=listing_id,
            precio=price,
            fecha_scrape=timestamp,
            loaded_at=timestamp,
            region="caba",
        )

    initial_rows = [make_snapshot_row("1", 10, 500), make_snapshot_row(None, 10, 1)]
    for rows in (
        initial_rows,
        [
            *initial_rows,
            make_snapshot_row("1", 20, None),
            make_snapshot_row("1", 5, 400),
        ],
    ):
        source_df = create_df(spark, rows, schemas.SNAPSHOT_ROWS)
        current_df = loading.upsert_current_listings(source_df, str(tmp_path))
    actual_df = current_df.selectExpr("day(first_seen)", "day(last_seen)", "precio")
    assert_same_rows(actual_df, [(5, 20, None)])
    assert Table(spark, f"{tmp_path}/quarantine").read().count() == 1


def test_upsert_reprocesses_month_when_values_change(spark, tmp_path):
    base_row = {
        "id": "1",
        "fecha_scrape": SCRAPED_AT,
        "loaded_at": SCRAPED_AT,
        "region": "caba",
    }
    for amounts in ({"expensas": 500}, {"precio": 500}, {"precio": 900}):
        source_df = create_df(spark, [base_row | amounts], schemas.SNAPSHOT_ROWS)
        current_df = loading.upsert_current_listings(source_df, str(tmp_path))
        assert current_df.first().precio == amounts.get("precio")


def test_small_merge_cost_is_independent_of_table_size(spark, tmp_path):
    def create_batch_df(month: int, size: int):
        timestamp = datetime(2025, month, 1)
        ids = [None, *map(str, range(size)), *[None] * size]
        rows = [
            {"id": listing_id, "fecha_scrape": timestamp, "loaded_at": timestamp}
            for listing_id in ids
        ]
        return create_df(spark, rows, schemas.SNAPSHOT_ROWS)

    def measure_merge_cost(table_size: int) -> int:
        loading.merge_batch(
            create_batch_df(9, table_size), f"{tmp_path}/{table_size}", "old"
        )
        with rows_moved(spark) as get_row_count:
            loading.merge_batch(
                create_batch_df(10, 2), f"{tmp_path}/{table_size}", "new"
            )
        return get_row_count()

    assert 0 < measure_merge_cost(5_000) == measure_merge_cost(5)
