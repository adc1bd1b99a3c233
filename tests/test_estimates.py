from collections import Counter, defaultdict

import numpy as np
import pytest

from rentlens import schemas
from rentlens.operators import estimates
from rentlens.queries import market, market_sql
from rentlens.settings import CAPITAL, SUBURBS
from rentlens.sources.tables import load
from tests.support import as_tuples, assert_same_rows, create_df, run_sql


def group_by_unit(rows) -> dict[tuple, list[tuple]]:
    rows_by_unit = defaultdict(list)
    for state, unit, *values in as_tuples(rows):
        rows_by_unit[state, unit].append(tuple(values))
    return rows_by_unit


def query_rows_by_unit(
    data_dir: str, columns: str, condition: str = "true"
) -> dict[tuple, list[tuple]]:
    sql = f"SELECT state, unit, {columns} FROM {market_sql.LISTINGS} WHERE {condition}"
    return group_by_unit(run_sql(sql, data_dir))


@pytest.mark.query("approx_unit_medians")
def test_approximate_median_rank_error_is_within_one_percent(result, data_dir):
    rows_by_unit = query_rows_by_unit(data_dir, "y, x, per_m2")
    estimates_by_unit = group_by_unit(result)
    assert estimates_by_unit.keys() == rows_by_unit.keys()
    for unit, [(listing_count, *medians)] in estimates_by_unit.items():
        assert listing_count == len(rows_by_unit[unit])
        for median, column in zip(
            medians, zip(*rows_by_unit[unit], strict=True), strict=True
        ):
            values = np.array([value for value in column if value is not None])
            assert (median is None) == (not len(values))
            assert (
                median is None
                or max(np.mean(values < median), np.mean(values > median)) <= 0.51
            )


@pytest.mark.query("scatter_sample")
def test_sample_matches_unit_distributions_and_is_independent_of_row_order(
    spark, result, data_dir
):
    rows_by_unit = query_rows_by_unit(
        data_dir, "id, area_m2, price", "area_m2 IS NOT NULL"
    )
    samples_by_unit = group_by_unit(result)
    assert samples_by_unit.keys() == rows_by_unit.keys()
    for unit, sample in samples_by_unit.items():
        population = rows_by_unit[unit]
        assert len(sample) == min(len(population), 200)
        assert {row[3] for row in sample} == {len(population) / len(sample)}
        assert Counter(row[:3] for row in sample) <= Counter(population)
        for column in (1, 2):
            population_values, sample_values = (
                np.sort([float(r[column]) for r in group])
                for group in (population, sample)
            )
            population_cdf, sample_cdf = (
                np.searchsorted(v, population_values, "right") / len(v)
                for v in (population_values, sample_values)
            )
            assert abs(population_cdf - sample_cdf).max() <= 0.2
    repartitioned_df = load(spark, data_dir, "published_listings").repartition(5)
    assert_same_rows(estimates.scatter_sample(repartitioned_df), result)


def test_duplicate_rows_are_sampled_proportionally(spark):
    base_listing = {"state": SUBURBS, "area_m2": 40, "price": 500}
    rows = [
        {**base_listing, "city": f"c{n % 10}", "id": n if n % 3 else -1}
        for n in range(30_000)
    ]
    sample_df = estimates.scatter_sample(create_df(spark, rows, schemas.CLEAN_LISTINGS))
    assert sample_df.filter("id = -1").count() / 2_000 == pytest.approx(1 / 3, abs=0.04)


def assert_matches_reference_bootstrap(interval, capital, suburbs):
    rng = np.random.default_rng(1)
    capital_medians, suburb_medians = (
        np.array([np.median(rng.choice(values, len(values))) for _ in range(10_000)])
        for values in (np.array(capital), np.array(suburbs))
    )
    low, high = np.quantile(
        capital_medians[suburb_medians != 0] / suburb_medians[suburb_medians != 0] - 1,
        [0.025, 0.975],
    )
    assert interval.premium == pytest.approx(
        np.median(capital) / np.median(suburbs) - 1
    )
    assert interval[1:] == pytest.approx((low, high), abs=max(0.1 * (high - low), 1e-9))


def test_interval_matches_reference_bootstrap(spark, sample_dir):
    sql = f"SELECT state, list(per_m2) FROM {market_sql.LISTINGS} WHERE area_m2 > 0 GROUP BY state"
    per_m2_by_state = dict(as_tuples(run_sql(sql, sample_dir)))
    interval = market.premium_interval(spark, sample_dir).first()
    assert_matches_reference_bootstrap(
        interval, per_m2_by_state[CAPITAL], per_m2_by_state[SUBURBS]
    )
    assert interval == market.premium_interval(spark, sample_dir).first()


def create_priced_listings_df(spark, capital, suburbs):
    prices = {CAPITAL: capital, SUBURBS: suburbs}
    rows = [
        {"state": state, "price": p, "area_m2": 1}
        for state in prices
        for p in prices[state]
    ]
    return create_df(spark, rows, schemas.CLEAN_LISTINGS)


@pytest.mark.parametrize(
    ("capital", "suburbs"),
    [([7], [5]), ([4, 10], [0, 2, 5]), (range(100, 140), [80] * 9 + [*range(60, 90)])],
)
def test_interval_handles_small_samples_and_ties(spark, capital, suburbs):
    interval = estimates.premium_interval(
        create_priced_listings_df(spark, capital, suburbs)
    ).first()
    assert_matches_reference_bootstrap(interval, capital, suburbs)


@pytest.mark.parametrize(
    ("capital", "suburbs"), [([], []), ([5], []), ([5], [0, 0, 9])]
)
def test_interval_is_null_for_missing_state_or_zero_denominator(
    spark, capital, suburbs
):
    assert_same_rows(
        estimates.premium_interval(create_priced_listings_df(spark, capital, suburbs)),
        [(None,) * 3],
    )
