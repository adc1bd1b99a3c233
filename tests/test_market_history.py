from datetime import date, datetime

import pytest

from rentlens import schemas
from rentlens.cli import main
from rentlens.defaults import RULES
from rentlens.plans import market_history
from rentlens.plans.market_history import MarketHistory
from tests.support import (
    Stopped,
    assert_same_rows,
    get_file_mtimes,
    create_df,
    stop_after,
)

SEPTEMBER, OCTOBER, NOVEMBER = (date(2025, month, 1) for month in (9, 10, 11))


def snapshots(spark, *records: tuple):
    rows = [
        dict(titulo=title, barrio="Boedo", precio=price, moneda="$", superficie=area)
        | {"fecha_scrape": datetime(2025, month, 30, 23, 59)}
        for month, title, price, area in records
    ]
    return create_df(spark, rows, schemas.REGIONAL_SNAPSHOT)


def test_update_is_atomic_and_recomputes_only_changed_months(spark, tmp_path):
    def update_history(*records: tuple) -> list[date]:
        return MarketHistory(spark, str(tmp_path)).update(
            snapshots(spark, *records), RULES
        )

    def read_areas(*months: date):
        listings_df = MarketHistory(spark, str(tmp_path)).listings(*months)
        return listings_df.selectExpr("month(month_start)", "title", "area_m2")

    initial_records = [
        (9, "a", 1410, 20.0),
        (9, "b", 1410, None),
        (10, "a", 2820, None),
    ]
    initial_records.append((11, "unpriced", None, None))
    assert update_history(*initial_records) == [SEPTEMBER, OCTOBER, NOVEMBER]
    initial_mtimes = get_file_mtimes(tmp_path)
    assert (
        update_history(*reversed(initial_records)) == []
        and get_file_mtimes(tmp_path) == initial_mtimes
    )

    late_record = (10, "d", 5640, 60.0)
    with stop_after(market_history, "write_split"), pytest.raises(Stopped):
        update_history(*initial_records, late_record)
    assert_same_rows(read_areas(), [(9, "a", 20), (9, "b", 20), (10, "a", None)])

    assert update_history(*initial_records, late_record) == [OCTOBER]
    assert_same_rows(read_areas(OCTOBER), [(10, "a", 60), (10, "d", 60)])
    assert len(list(tmp_path.glob("*/listings/month=2025-09-01"))) == 1
    kpis_df = MarketHistory(spark, str(tmp_path)).kpis()
    assert_same_rows(
        kpis_df.select("month_start", "median_price"), [(SEPTEMBER, 1), (OCTOBER, 3)]
    )


def test_cli_recomputes_month_when_exchange_rate_changes(spark, tmp_path):
    snapshots(spark, (9, "a", 1410, 20.0)).write.parquet(f"{tmp_path}/rows")
    for rate, expected_usd in (("1410", 1), ("705", 2)):
        main(
            [
                "market-history",
                f"{tmp_path}/rows",
                f"{tmp_path}/history",
                "--rate",
                rate,
            ]
        )
        assert (
            MarketHistory(spark, f"{tmp_path}/history").kpis().first().median_price
            == expected_usd
        )
