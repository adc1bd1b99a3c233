"""Tests whose expected results are computed by hand or known from the simulation parameters."""

import random
from datetime import datetime, timedelta

import pytest

from rentlens import schemas
from rentlens.defaults import REGIONS, RULES
from rentlens.operators import history, market, sensitivity
from rentlens.operators.pages import scan_pages
from rentlens.operators.snapshots import snapshot_counts
from rentlens.operators.trends import crawl_coverage
from rentlens.settings import CAPITAL, SUBURBS
from tests import markup
from tests.support import assert_same_rows, create_df


def day(number: float) -> datetime:
    """Return the timestamp `number` days after Monday, 2025-09-01 08:00."""
    return datetime(2025, 9, 1, 8) + timedelta(number)


def create_snapshot_df(spark, rows):
    """Create a snapshot DataFrame from (id, scrape day[, price, currency, load day]) tuples."""
    columns = ("id", "fecha_scrape", "precio", "moneda", "loaded_at")
    typed_rows = [
        (ad_id, day(scrape_day), *rest[:2], *map(day, rest[2:]))
        for ad_id, scrape_day, *rest in rows
    ]
    records = [dict(zip(columns, row), region="caba") for row in typed_rows]
    return create_df(spark, records, schemas.SNAPSHOT_ROWS)


@pytest.fixture
def flats(spark):
    rows = [
        (CAPITAL, "Comuna 2", CAPITAL, 600, 50),
        (CAPITAL, "comuna 2 ", CAPITAL, 640, 40),
        (CAPITAL, None, CAPITAL, 900, 60),
        (SUBURBS, None, "Lanus", 400, 50),
        (SUBURBS, None, "LANUS", 480, 40),
        (SUBURBS, None, "Lanus", 999, None),
    ]
    columns = ("state", "comuna", "city", "price", "area_m2")
    return create_df(
        spark, [dict(zip(columns, row)) for row in rows], schemas.CLEAN_LISTINGS
    )


def test_region_premium(flats):
    assert_same_rows(market.region_premium(flats), [(15.0, 10.0, 0.5)])


def test_geo_unit_stats(flats):
    assert_same_rows(
        market.geo_unit_stats(flats),
        [
            (CAPITAL, "comuna 2", 2, 1 / 3, 14.0),
            (CAPITAL, None, 1, 1 / 6, 15.0),
            (SUBURBS, "lanus", 3, 1 / 2, 10.0),
        ],
    )


def test_snapshot_counts(spark):
    rows = [
        ("1", 0, 5, "$", 0),
        ("1", 0, None, "$", 1),
        ("01", 0, 5, "$", 1),
        (None, 0, 5, "$", 1),
    ]
    counts_df = snapshot_counts(
        create_snapshot_df(spark, [*rows, (None, 2, None, None, 2)])
    )
    assert_same_rows(
        counts_df, [("caba", day(0), 4, 2, 3, 2), ("caba", day(2), 1, 0, 0, 1)]
    )


def test_scan_pages(spark):
    requests = [
        ("lanus", 1, 503),
        ("lanus", 1, 200),
        ("lanus", 1, 200),
        ("lanus", 51, 200),
    ]
    pages = [
        {
            "page_id": n,
            "url": markup.build_url(slug, page_no),
            "status": status,
            "html": "",
            "run_ts": day(0),
        }
        for n, (slug, page_no, status) in enumerate(
            [*requests, ("lanus", 2, None), ("luna", 1, 200)]
        )
    ]
    scanned_df = scan_pages(
        create_df(spark, pages, schemas.SEARCH_PAGES), REGIONS
    ).sort("page_id")
    assert [(row.page_no, row.outcome) for row in scanned_df.collect()] == [
        (1, "failed"),
        (1, "ok"),
        (1, "repeat"),
        (51, "out_of_range"),
        (2, "failed"),
        (None, "unknown_url"),
    ]


def test_price_history(spark):
    observations = [
        (0, 500, "$"),
        (1, 500, "$"),
        (1.25, 400, "$"),
        (1.25, 600, "$"),
        (2, None, "$"),
    ]
    rows = [
        ("a", *observation)
        for observation in [*observations, (3, 600, "USD"), (9, 500, "$")]
    ]
    assert_same_rows(
        history.price_history(create_snapshot_df(spark, rows)),
        [
            ("a", 1, 500, "$", day(0), day(1.25), 2),
            ("a", 2, 600, "$", day(1.25), day(3), 1),
            ("a", 3, 600, "USD", day(3), day(9), 1),
            ("a", 4, 500, "$", day(9), None, 1),
        ],
    )


def test_time_on_market(spark):
    rows = [
        ("a", 0),
        ("a", 14),
        ("a", 14),
        ("a", 28.5),
        ("b", 25),
        ("c", 40),
        (None, 3),
    ]
    assert_same_rows(
        history.time_on_market(create_snapshot_df(spark, rows)),
        [
            ("a", 1, day(0), day(14), 2, 14, False),
            ("a", 2, day(28.5), day(28.5), 1, 0, True),
            ("b", 1, day(25), day(25), 1, 0, False),
            ("c", 1, day(40), day(40), 1, 0, True),
        ],
    )


def compute_survival_curve(spark, lifetimes: list[int]) -> dict[int, float]:
    """Return the survival curve for 60 daily crawls, adding one listing per lifetime each day."""
    rows = [
        (f"{start_day}/{index}", scrape_day)
        for start_day in range(60)
        for index, lifetime in enumerate(lifetimes)
        for scrape_day in range(start_day, min(start_day + lifetime + 1, 60))
    ]
    curve_df = history.listing_survival(create_snapshot_df(spark, rows))
    return dict(curve_df.select("days_listed", "survival").collect())


def test_survival_drops_to_zero_at_fixed_lifetime(spark):
    assert compute_survival_curve(spark, [10]) == {**dict.fromkeys(range(10), 1), 10: 0}


def test_survival_decays_geometrically_with_constant_hazard(spark):
    curve = compute_survival_curve(
        spark, [days for days in range(6) for _ in range(32 >> days)] + [6]
    )
    assert curve == pytest.approx(
        {**{days: 0.5 ** (days + 1) for days in range(6)}, 6: 0}
    )


def test_crawl_coverage_estimates_match_simulated_market(spark):
    rng = random.Random(0)
    rows = [
        (str(ad_id), scrape_day)
        for scrape_day in range(4)
        for ad_id in range(10_000)
        if rng.random() < 0.2
    ]
    (weekly_stats,) = crawl_coverage(create_snapshot_df(spark, rows)).collect()
    assert weekly_stats.estimated_ids == pytest.approx(10_000, rel=0.04)
    assert weekly_stats.coverage == pytest.approx(1 - 0.8**4, abs=0.03)


def create_raw_listings_df(spark, *listings: tuple):
    rows = [
        {
            "id": n,
            "title": str(n),
            "district": "Lanus",
            "price": price,
            "currency": currency,
            "surface_m2": area,
        }
        for n, (price, currency, area) in enumerate(listings)
    ]
    return create_df(spark, rows, schemas.RAW_LISTINGS)


def test_exchange_rate_sensitivity(spark):
    raw_df = create_raw_listings_df(spark, (705_000, "$", 50), (300, "USD", 50))
    rate_rows = [{"ars_per_usd": rate} for rate in (1000, 1200, None, 1500)]
    rates_df = create_df(spark, rate_rows, schemas.SCHEMAS_BY_TABLE["exchange_rates"])
    assert_same_rows(
        sensitivity.exchange_rate_sensitivity(raw_df, rates_df, RULES),
        [
            ("lowest", 1000, SUBURBS, 2, 502.5, 50.0, 10.05),
            ("fixed", 1410, SUBURBS, 2, 400.0, 50.0, 8.0),
            ("highest", 1500, SUBURBS, 2, 385.0, 50.0, 7.7),
        ],
    )


def test_imputation_impact(spark):
    raw_df = create_raw_listings_df(
        spark, (400, "USD", 40), (600, "USD", 60), (800, "USD", None)
    )
    assert_same_rows(
        sensitivity.imputation_impact(raw_df, RULES),
        [
            (SUBURBS, "stated", 2, 500.0, 50.0, 10.0, 1.0),
            (SUBURBS, "unstated", 1, 800.0, 50.0, 16.0, None),
            (SUBURBS, "all", 3, 600.0, 50.0, 10.0, 0.5),
        ],
    )
