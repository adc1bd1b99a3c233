from decimal import Decimal

import pyarrow as pa
import pytest

from rentlens import defaults, schemas
from rentlens.functions.text import NO_BREAK_SPACE
from rentlens.operators import cleaning, impute, places
from rentlens.plans import cleaning as jobs
from rentlens.settings import CAPITAL, SUBURBS, CleaningSettings
from rentlens.sources.rules import read_regions, read_rule_book
from rentlens.sources.tables import Table, load
from tests import brute_force
from tests.support import (
    Stopped,
    assert_same_rows,
    assert_same_table,
    get_file_mtimes,
    create_df,
    run_sql,
    stop_after,
)

RAW_COLUMNS = [name for name in schemas.RAW_LISTINGS.names if name != "link"]
EXAMPLE_RAW_ROWS = [
    (1, "A 1", "Depto", "Palermo", "Palermo Soho", 705000, "$", 141000, 40, 1, 2),
    (2, "A 2", "Depto", CAPITAL, "Palermo", 600, "USD", 282000, 44, 2, 3),
    (3, "A 3", "Depto", "Palermo", "Palermo Chico", 564705, "$", None, 9, None, None),
    (4, "A 1", "DEPTO", "Palermo", "Palermo Viejo", 846000, "$", 141000, 90, 1, 2),
    (5, "A 5", "Depto", CAPITAL, "Recoleta", 423000, "USD", None, None, None, None),
    (6, "A 6", "ALQUILER", "Wilde", None, 70500, "USD", 70500, 45, 1, 2),
    (7, "A 7", "Venta", "Wilde", None, 70500, "USD", 14100, 80, 2, 3),
    (8, "A 8", "Depto", "Wilde", None, None, None, 14100, 80, 2, 3),
    (9, "A 9", "Depto", None, None, 50000, None, None, None, None, None),
    (
        10,
        "Av. Corrientes 1800",
        "Depto",
        CAPITAL,
        "Centro",
        30000,
        "USD",
        423000,
        100,
        3,
        4,
    ),
    (14122968, "A 11", "Depto", "Wilde", None, 282000, "$", 99999999, 14, None, 1),
]
EXPECTED_CLEAN_ROWS = [
    (1, CAPITAL, "Palermo", 500, "USD", 100, 40, 1, 2, CAPITAL, "Comuna 14"),
    (2, CAPITAL, "Palermo", 600, "USD", 200, 44, 2, 3, CAPITAL, "Comuna 14"),
    (3, CAPITAL, "Palermo", 401, "USD", 150, 42, 1, 2, CAPITAL, "Comuna 14"),
    (5, CAPITAL, "Recoleta", 300, "USD", 200, 44, 1, 2, CAPITAL, "Comuna 2"),
    (6, "Avellaneda", "Wilde", 50, "USD", 50, 45, 1, 2, SUBURBS, None),
    (9, None, None, 50000, None, None, None, None, None, SUBURBS, None),
    (10, CAPITAL, "San Nicolas", 30000, "USD", 300, 100, 3, 4, CAPITAL, None),
    (14122968, "Avellaneda", "Wilde", 200, "USD", 50, 14, None, 1, SUBURBS, None),
]
LOCATION_CASES = {
    (CAPITAL, "San Nicolás"): (CAPITAL, "San Nicolas", "Comuna 1"),
    ("Almagro", "Almagro Norte"): (CAPITAL, "Almagro", "Comuna 5"),
    ("Centro", "Microcentro"): (CAPITAL, "Microcentro", "Comuna 1"),
    ("Núñez", "River"): (CAPITAL, "Nuñez", None),
    ("Nunez", "River"): (CAPITAL, "River", None),
    ("Barrio Norte", "Barrio Norte"): (CAPITAL, "Barrio Norte", None),
    (f"{NO_BREAK_SPACE}Belgrano{NO_BREAK_SPACE}", "Belgrano R"): (
        CAPITAL,
        "Belgrano",
        "Comuna 13",
    ),
    ("Martínez", "Vías a Río"): ("San Isidro", "Martinez", None),
    ("Haedo", "Haedo Norte"): ("Moron", "Haedo", None),
    ("José León Suárez", "Estación"): ("General San Martin", "Jose Leon Suarez", None),
    ("La Matanza", "Ramos Mejía"): ("Ramos Mejia", "La Matanza", None),
    ("Partido de La Matanza", "Ramos Mejía"): ("La Matanza", "Ramos Mejia", None),
    ("Remedios de Escalada", "Escalada Este"): ("Lanus", "Remedios De Escalada", None),
    ("Buenos Aires", "San Isidro"): ("San Isidro", None, None),
    (None, None): (None, None, None),
}


@pytest.fixture
def worked_raw(spark):
    rows = [dict(zip(RAW_COLUMNS, row, strict=True)) for row in EXAMPLE_RAW_ROWS]
    return create_df(spark, rows, schemas.RAW_LISTINGS)


def listings(spark, columns: str, rows):
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return create_df(spark, records, schemas.LISTING)


def write_snapshot_file(inbox, number: int, *records: str):
    inbox.mkdir(exist_ok=True)
    file = inbox / f"datos_scrape_caba20250901_00000{number}.csv"
    file.write_text("\n".join([",".join(schemas.SNAPSHOT.names), *records]))


def test_clean_listings_handles_duplicated_and_shuffled_input(worked_raw):
    clean_df = cleaning.clean_listings(
        worked_raw.union(worked_raw).repartition(5), defaults.RULES
    )
    assert_same_rows(clean_df.drop("link", "address", "title"), EXPECTED_CLEAN_ROWS)


def test_standardizes_and_classifies_locations(spark):
    input_df = listings(
        spark, "id city neighborhood", [(n, *p) for n, p in enumerate(LOCATION_CASES)]
    )
    standardized_df = places.standardize_places(
        cleaning.normalize_text(input_df), defaults.RULES.places
    )
    classified_df = places.classify_places(standardized_df, defaults.RULES)
    expected = [
        (row_id, *location) for row_id, location in enumerate(LOCATION_CASES.values())
    ]
    assert_same_rows(
        classified_df.select("id", "city", "neighborhood", "comuna"), expected
    )


def test_default_rules_are_equivalent_to_rule_tables(spark, sample_dir):
    table_rules = read_rule_book(spark, sample_dir)._replace(
        addresses=defaults.RULES.addresses
    )
    raw_df = load(spark, sample_dir, "raw_listings")
    assert_same_rows(
        cleaning.clean_rows(raw_df, defaults.RULES),
        cleaning.clean_rows(raw_df, table_rules),
    )
    assert set(read_regions(spark, sample_dir)) == set(defaults.REGIONS)


def test_price_limits_are_exclusive(spark):
    titles = {
        30000: "",
        30001: "",
        65000: "alquiler",
        65001: "alquiler",
        390000: "",
        390001: "",
    }
    input_df = listings(
        spark, "price title currency", [(*row, "USD") for row in titles.items()]
    )
    fixed_df = cleaning.fix_outliers(input_df).select("price", "currency")
    assert_same_rows(fixed_df, [(30000, "USD"), (65001, "$"), (390001, "$")])


def test_null_and_empty_neighborhoods_have_separate_medians(spark):
    groups = {None: [20, None], "": [60, None], "x": [40.01, 40.02, None]}
    areas = [(name, area) for name, group in groups.items() for area in group]
    input_df = listings(
        spark, "neighborhood area_m2 city", [(*row, "Lanus") for row in areas]
    )
    expected = [20, 20, 60, 60, *map(Decimal, ["40.01", "40.02", "40.02"])]
    assert_same_rows(
        impute.impute_by_location(input_df).select("area_m2"), zip(expected)
    )


def test_median_preserves_decimal_precision_for_large_amounts(spark):
    amounts = ["9999999999999999.99", "0.02", None]
    input_df = listings(
        spark, "id expenses city", [(*row, "Lanus") for row in enumerate(amounts)]
    )
    imputed_row = impute.impute_by_location(input_df).filter("id = 2").first()
    assert imputed_row.expenses == Decimal("5000000000000000.01")


def test_rebuild_overwrites_target_and_rejects_cleaned_source(
    spark, worked_raw, tmp_path
):
    source = f"{tmp_path}/raw"
    target = f"{tmp_path}/clean"
    worked_raw.write.parquet(source)
    raw_mtimes = get_file_mtimes(tmp_path / "raw")
    Table(spark, target).replace(create_df(spark, [{"id": 1}], schemas.CLEAN_LISTINGS))
    jobs.rebuild_clean_table(
        spark, source, target, defaults.RULES, CleaningSettings(Decimal(705))
    )
    assert_same_rows(
        Table(spark, target).read().filter("id = 1").select("price"), [(1000,)]
    )
    assert get_file_mtimes(tmp_path / "raw") == raw_mtimes
    with pytest.raises(schemas.SchemaMismatch, match="district"):
        jobs.rebuild_clean_table(spark, target, f"{tmp_path}/again", defaults.RULES)


def test_exchange_rate_must_be_positive():
    with pytest.raises(ValueError, match="exchange rate"):
        CleaningSettings(Decimal(0))


def test_audit_records_dropped_rows_with_raw_values(spark, worked_raw, tmp_path):
    jobs.audit_cleaning(worked_raw, str(tmp_path), defaults.RULES)
    assert_same_rows(
        Table(spark, str(tmp_path)).read().select("id", "step_name", "district"),
        [
            (4, "dedup_listings", "Palermo"),
            (7, "price_outlier", "Wilde"),
            (8, "missing_price", "Wilde"),
        ],
    )


@pytest.mark.query("refresh_clean_table")
def test_refresh_report_matches_brute_force(result, data_dir):
    old_raw = run_sql("FROM raw_listings", data_dir)
    added_raw = brute_force.compute_raw_listings(
        data_dir, brute_force.parse_snapshot_files(data_dir)[0]
    )
    old_clean = brute_force.compute_clean_listings(data_dir, old_raw)
    new_clean = brute_force.compute_clean_listings(
        data_dir, pa.concat_tables([old_raw, added_raw])
    )
    sql = """
        SELECT state, lower(rtrim(city, ' ')) AS city,
            count(*) FILTER (side = 1) AS rows_before, count(*) FILTER (side = 2) AS rows_after,
            count(*) FILTER (side = 3) AS rows_added, count(*) FILTER (side = 4) AS rows_removed
        FROM (
            SELECT *, 1 AS side FROM earlier
            UNION ALL SELECT *, 2 FROM later
            UNION ALL SELECT *, 3 FROM (FROM later EXCEPT ALL FROM earlier)
            UNION ALL SELECT *, 4 FROM (FROM earlier EXCEPT ALL FROM later)
        ) GROUP BY ALL
    """
    expected = run_sql(sql, data_dir, earlier=old_clean, later=new_clean)
    assert_same_table(result, expected)


def test_failed_refresh_preserves_table_and_retry_ingests_each_file_once(
    spark, worked_raw, tmp_path
):
    inbox = tmp_path / "inbox"
    warehouse = f"{tmp_path}/warehouse"

    def refresh():
        changes_df = jobs.refresh_clean_table(
            spark, str(inbox), warehouse, defaults.RULES
        )
        return tuple(
            changes_df.selectExpr("sum(rows_added)", "sum(rows_removed)").first()
        )

    def count_rows(name):
        return Table(spark, f"{warehouse}/{name}").read().count()

    jobs.initialize_warehouse(worked_raw, warehouse, defaults.RULES)
    write_snapshot_file(
        inbox, 1, "20,,B 1,Nuevo,Lanus,Este,1410,$,,,,,2025-09-01 00:00:01", "21,cut"
    )
    with stop_after(jobs, "clean_listings"), pytest.raises(Stopped):
        refresh()
    assert count_rows("clean") == len(EXPECTED_CLEAN_ROWS)

    jobs.initialize_warehouse(worked_raw, warehouse, defaults.RULES)
    assert [refresh(), refresh()] == [(1, 0), (0, 0)]
    assert (count_rows("raw"), count_rows("quarantine")) == (
        len(EXAMPLE_RAW_ROWS) + 1,
        1,
    )
