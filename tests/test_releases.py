from datetime import datetime

import pyarrow.parquet as pq
import pytest

from rentlens import schemas
from rentlens.cli import main
from rentlens.defaults import RULES
from rentlens.plans import releasing
from rentlens.plans.compaction import SnapshotStore
from rentlens.queries.cleaning_sql import CLEAN_LISTINGS, name_key
from rentlens.settings import CAPITAL, SUBURBS
from rentlens.sources import files
from rentlens.sources.tables import Table
from tests.support import Stopped, assert_same_rows, get_file_mtimes, create_df, run_sql

VALID_LISTING = {
    "city": CAPITAL,
    "neighborhood": "Palermo",
    "state": CAPITAL,
    "comuna": "COMUNA 14 ",
}
VALID_LISTING |= {
    "price": 500,
    "currency": "usd",
    "expenses": 90,
    "area_m2": 14,
    "rooms": 1,
    "bedrooms": 1,
}


def listings(spark, *overrides: dict):
    rows = [
        {**VALID_LISTING, "id": n, "title": f"flat {n}", **override}
        for n, override in enumerate(overrides)
    ]
    return create_df(spark, rows, schemas.CLEAN_LISTINGS)


def refuse_to_commit(*_):
    raise Stopped


def test_invalid_rows_are_quarantined_with_all_failed_checks(spark, tmp_path):
    invalid_overrides = (
        {"currency": None, "price": 30_001},
        {"area_m2": 13, "rooms": None},
        {"city": "Lanus"},
    )
    listings_df = listings(
        spark, {}, *invalid_overrides, {"title": "Twin"}, {"title": "twin "}
    )
    for _ in range(2):
        summary_df = releasing.verify_clean_table(listings_df, str(tmp_path), RULES)
    quarantine_df = Table(spark, f"{tmp_path}/quarantine").read()
    assert [
        " ".join(row.failed_checks) for row in quarantine_df.sort("id").collect()
    ] == [
        "currency price",
        "area gaps",
        "state comuna",
        "duplicate",
        "duplicate",
    ]
    verified_df = Table(spark, f"{tmp_path}/verified").read()
    assert_same_rows(
        verified_df.union(quarantine_df.drop("failed_checks")), listings_df
    )
    assert_same_rows(
        summary_df.filter("rows_failed > 1"), [("duplicate", 6, 2, 4), ("any", 6, 5, 1)]
    )
    with pytest.raises(schemas.SchemaMismatch):
        releasing.verify_clean_table(listings_df.drop("comuna"), str(tmp_path), RULES)


def test_release_drift_threshold_is_inclusive(spark, tmp_path):
    def create_rents_df(min_price: int):
        return listings(spark, *({"price": min_price + n} for n in range(10)))

    live_table = Table(spark, f"{tmp_path}/live")
    live_table.replace(create_rents_df(500))
    drift_df = releasing.release_unless_drifted(
        create_rents_df(502), live_table.path, str(tmp_path)
    )
    price_drift_df = drift_df.filter("field_name = 'price'").select(
        "geo_level", "distance", "released"
    )
    assert_same_rows(
        price_drift_df, [(level, 0.2, False) for level in ("all", "state", "unit")]
    )
    assert_same_rows(live_table.read(), create_rents_df(500))
    assert_same_rows(Table(spark, f"{tmp_path}/candidate").read(), create_rents_df(502))

    create_rents_df(501).write.parquet(f"{tmp_path}/new")
    main(["release", f"{tmp_path}/new", str(tmp_path), "--live", live_table.path])
    assert_same_rows(live_table.read(), create_rents_df(501))


@pytest.mark.query("dashboard_data_model")
def test_data_model_counts_listings_per_place_with_stable_keys(result, data_dir):
    place_columns = ", ".join(["state", *map(name_key, releasing.MODEL_PLACE[1:])])
    counts_sql = f"""
        SELECT {place_columns}, count(*) FILTER (first), count(*) FILTER (first IS NULL) FROM (
            SELECT *, true AS first FROM published_listings UNION ALL BY NAME ({CLEAN_LISTINGS})
        ) GROUP BY ALL
    """
    assert_same_rows(
        result.drop("place_key", "key_before"), run_sql(counts_sql, data_dir)
    )
    rows = result.collect()
    assert len({row.place_key for row in rows} - {None}) == len(rows)
    assert all(
        row.key_before == (row.place_key if row.listings_before else None)
        for row in rows
    )


def test_repeated_and_failed_loads_leave_data_model_unchanged(
    spark, tmp_path, monkeypatch
):
    def read_model_tables() -> list:
        table_names = ("places", "listings")
        return [
            set(releasing.model_table(spark, str(tmp_path), name).collect())
            for name in table_names
        ]

    listings_df = listings(
        spark, {}, {"neighborhood": None}, {"neighborhood": ""}, {"state": SUBURBS}
    )
    releasing.load_data_model(listings_df, str(tmp_path))
    initial_tables = read_model_tables()
    releasing.load_data_model(listings_df, str(tmp_path))
    monkeypatch.setattr(releasing, "digest", lambda *_: "state")
    with pytest.raises(ValueError, match="exactly one place"):
        releasing.load_data_model(listings_df, str(tmp_path))
    assert read_model_tables() == initial_tables and len(initial_tables[0]) == 4


def create_snapshot_df(spark, month: int, load_day: int, ids: str):
    timestamps = {
        "fecha_scrape": datetime(2025, month, 1),
        "loaded_at": datetime(2025, 12, load_day),
    }
    rows = [{"id": listing_id, "region": "caba", **timestamps} for listing_id in ids]
    return create_df(spark, rows, schemas.SNAPSHOT_ROWS)


def test_compaction_keeps_latest_load_per_run_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    def read_ids() -> str:
        return "".join(sorted(row.id for row in store.read().collect()))

    store = SnapshotStore(spark, str(tmp_path))
    store.append(
        create_snapshot_df(spark, 9, 2, "abc").union(
            create_snapshot_df(spark, 10, 2, "zz")
        ),
        "first",
    )
    store.compact()
    october_mtimes = get_file_mtimes(tmp_path / "month=2025-10")
    for label, load_args in (
        ("x", (3, "d")),
        ("x", (3, "d")),
        ("y", (3, "d")),
        ("older", (1, "e")),
    ):
        store.append(create_snapshot_df(spark, 9, *load_args), label)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(files, "touch", refuse_to_commit)
        store.compact()
    assert read_ids() == "abcddezz"

    report_df = store.compact().drop("files_before")
    assert_same_rows(report_df, [("2025-09", 6, 2, 1), ("2025-10", 2, 2, 1)])
    assert get_file_mtimes(tmp_path / "month=2025-10") == october_mtimes
    assert store.expire() == [] and not list(tmp_path.glob("*/*-append-*"))
    assert read_ids() == "ddzz"


def test_batch_replay_is_idempotent_after_file_expiry(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    batch_df = create_snapshot_df(spark, 9, 2, "ab")
    store.append(batch_df, "first")
    store.compact()
    assert store.expire() == [] and not list(tmp_path.glob("*/*-append-*"))
    SnapshotStore(spark, str(tmp_path)).append(batch_df, "first")
    assert sorted(row.id for row in store.read().collect()) == ["a", "b"]


def test_cli_stores_batch_idempotently_and_compacts_it(spark, tmp_path):
    create_snapshot_df(spark, 9, 2, "abc").write.parquet(f"{tmp_path}/batch")
    for _ in range(2):
        main(["store-snapshots", f"{tmp_path}/batch", f"{tmp_path}/store"])
    main(["compact", f"{tmp_path}/store", f"{tmp_path}/report", "--keep", "0"])
    report_df = Table(spark, f"{tmp_path}/report").read()
    (append_dir,) = tmp_path.glob("store/*/*-append-*")
    size_bytes = sum(file.stat().st_size for file in append_dir.glob("*.parquet"))
    assert_same_rows(
        report_df.drop("files_before"),
        [("2025-09", 3, 3, 1, size_bytes, [f"file:{append_dir}"])],
    )


def test_new_batch_with_reused_file_name_is_stored(spark, tmp_path):
    for load_day, ids in ((2, "ab"), (3, "c")):
        pq.write_table(
            create_snapshot_df(spark, 9, load_day, ids).toArrow(),
            tmp_path / "batch.parquet",
        )
        main(["store-snapshots", f"{tmp_path}/batch.parquet", f"{tmp_path}/store"])
    stored_df = SnapshotStore(spark, f"{tmp_path}/store").read()
    assert sorted(row.id for row in stored_df.collect()) == ["a", "b", "c"]
