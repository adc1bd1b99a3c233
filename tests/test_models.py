import random
from collections import Counter
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentlens import schemas
from rentlens.models import same_flat
from rentlens.models.area import build_area_model
from rentlens.models.comuna import build_comuna_model
from rentlens.models.rent import build_rent_model
from rentlens.models.sale_ads import PRICE_CLASSES, detect_sale_ads
from rentlens.models.same_flat import match_flats
from rentlens.models.segments import build_segments
from rentlens.queries import models
from rentlens.settings import CAPITAL
from rentlens.sources.tables import Table, load
from tests.support import (
    assert_same_rows,
    create_df,
    own_stages,
    run_sql,
    read_table_rows,
)

BASELINE_ERRORS = {
    "size_line_error": """
        SELECT median(abs((intercept + slope * area_m2) / price - 1)) FROM published_listings, (
            SELECT regr_slope(price, area_m2) AS slope, regr_intercept(price, area_m2) AS intercept
            FROM published_listings WHERE id % 5 IS DISTINCT FROM 0
        ) WHERE id % 5 = 0 AND price > 0
    """,
    "location_median_error": """
        SELECT median(abs(estimate - surface_m2)) FROM (
            SELECT *, if(id % 5 = 0, NULL, surface_m2::DOUBLE) AS seen, coalesce(
                median(seen) OVER (PARTITION BY district, neighborhood), median(seen) OVER ()
            ) AS estimate
            FROM raw_listings WHERE surface_m2 >= 14
        ) WHERE id % 5 = 0
    """,
}


@pytest.mark.parametrize(
    ("build", "table", "target", "baseline", "gain"),
    [
        (build_rent_model, "published_listings", "price", "size_line_error", 0.8),
        (build_area_model, "raw_listings", "surface_m2", "location_median_error", 0.7),
    ],
)
def test_regressions_beat_baselines_without_test_set_leakage(
    spark, sample_dir, tmp_path, build, table, target, baseline, gain
):
    listings_df = load(spark, sample_dir, table)
    predictions_df = build(listings_df, str(tmp_path))
    report = Table(spark, f"{tmp_path}/report").read().first()
    assert report.test_rows >= 500 and report.model_error <= gain * report[baseline]
    y_true, y_pred = np.array(
        [(r[1], r[3]) for r in predictions_df.collect() if r.is_test], float
    ).T
    errors = abs(y_pred - y_true) / (y_true.clip(0.01) if target == "price" else 1)
    assert np.median(errors) == pytest.approx(report.model_error, rel=0.05)
    expected_baseline_error = run_sql(BASELINE_ERRORS[baseline], sample_dir)[0][
        0
    ].as_py()
    assert report[baseline] == pytest.approx(expected_baseline_error)
    assert_same_rows(
        predictions_df.select("id", target), listings_df.select("id", target)
    )

    altered_target = F.expr(f"if(id % 5 = 0, 77, {target})").cast(schemas.AMOUNT)
    retrained_df = build(listings_df.withColumn(target, altered_target), str(tmp_path))
    assert_same_rows(
        retrained_df.drop(target, "is_test"), predictions_df.drop(target, "is_test")
    )


@pytest.mark.parametrize(
    ("table", "least"),
    [
        pytest.param("published_listings", 0.01, marks=pytest.mark.query("rent_model")),
        pytest.param("raw_listings", 14, marks=pytest.mark.query("area_model")),
    ],
)
def test_every_row_has_finite_prediction(result, data_dir, table, least):
    predictions = np.array([row[-1] for row in result.collect()])
    assert len(predictions) == len(read_table_rows(data_dir, table))
    assert np.isfinite(predictions).all() and (predictions >= least).all()


def test_rent_model_is_robust_to_placeholder_prices(spark, tmp_path):
    rows = [
        {"id": listing_id, "area_m2": area, "price": 10 * area if listing_id % 3 else 1}
        for listing_id, area in enumerate([*range(20, 120)] * 6)
    ]
    predictions_df = build_rent_model(
        create_df(spark, rows, schemas.CLEAN_LISTINGS), str(tmp_path)
    )
    for row in predictions_df.filter("price > 1").collect():
        assert row.predicted_price == pytest.approx(float(row.price), rel=0.05)


@pytest.mark.parametrize("sample_rows", [100_000, 500])
def test_rent_model_is_accurate_with_high_cardinality_neighborhoods(
    spark, tmp_path, sample_rows
):
    prices_per_m2 = np.random.default_rng(0).lognormal(2.3, 0.3, 1_000)
    rows = [
        {
            "id": 100 * neighborhood_id + n,
            "neighborhood": f"n{neighborhood_id}",
            "area_m2": area,
        }
        | {"price": round(area * price_per_m2, 2)}
        for neighborhood_id, price_per_m2 in enumerate(prices_per_m2)
        for n, area in enumerate(range(25 + neighborhood_id % 7, 125, 2))
    ]
    listings_df = create_df(spark, rows, schemas.CLEAN_LISTINGS)
    test_rows = (
        build_rent_model(listings_df, str(tmp_path), sample_rows)
        .filter("is_test")
        .collect()
    )
    errors = [abs(row.predicted_price / float(row.price) - 1) for row in test_rows]
    assert np.median(errors) < 0.02 and max(errors) < 0.1


def test_rent_model_extrapolates_to_large_flats(spark, tmp_path):
    areas = [*range(20, 300)] * 3
    rows = [
        {"id": 5 * n + 1, "area_m2": a, "price": 16 * a} for n, a in enumerate(areas)
    ]
    rows += [
        {"id": 5 * n, "area_m2": a, "price": 1} for n, a in enumerate([500, 501, None])
    ]
    predictions_df = build_rent_model(
        create_df(spark, rows, schemas.CLEAN_LISTINGS), str(tmp_path)
    )
    predicted_prices = [
        row.predicted_price
        for row in predictions_df.filter("is_test").sort("id").collect()
    ]
    assert predicted_prices == pytest.approx([8_000, 8_016, 800], rel=0.02)


def test_rent_model_predicts_without_training_rows(spark, tmp_path):
    holdout_df = create_df(spark, [{"id": 5, "price": 500}], schemas.CLEAN_LISTINGS)
    assert build_rent_model(holdout_df, str(tmp_path)).first().predicted_price > 0


def test_comuna_model_beats_baseline_and_ignores_case_and_test_labels(
    spark, sample_dir, tmp_path
):
    listings_df = load(spark, sample_dir, "published_listings")
    predictions_df = build_comuna_model(listings_df, str(tmp_path))
    test_rows = predictions_df.filter("is_test").collect()
    num_correct = sum(row.comuna == row.predicted_comuna for row in test_rows)
    assert num_correct - max(
        Counter(row.comuna for row in test_rows).values()
    ) >= 0.4 * len(test_rows)
    report = Table(spark, f"{tmp_path}/report").read().collect()
    assert sum(row.accuracy * row.test_rows for row in report) == pytest.approx(
        num_correct
    )

    altered_columns = {name: F.upper(name) for name in ("address", "title")}
    altered_columns["comuna"] = F.expr("if(id % 5 = 0, 'Comuna 99', comuna)")
    retrained_df = build_comuna_model(
        listings_df.withColumns(altered_columns), str(tmp_path)
    )
    assert_same_rows(
        *(df.select("id", "predicted_comuna") for df in (retrained_df, predictions_df))
    )


@pytest.mark.query("comuna_model")
def test_every_capital_row_is_assigned_comuna_from_training_labels(result, data_dir):
    sql = f"""
        SELECT id, comuna, coalesce(comuna IS NOT NULL AND id % 5 = 0, false)
        FROM published_listings WHERE state = '{CAPITAL}'
    """
    assert_same_rows(result.drop("predicted_comuna"), run_sql(sql, data_dir))
    rows = result.collect()
    training_labels = {row.comuna for row in rows if row.comuna and not row.is_test}
    assert {row.predicted_comuna for row in rows} <= training_labels


def test_comuna_prediction_is_null_without_training_rows(spark, tmp_path):
    rows = [{"id": 5, "state": CAPITAL, "comuna": "Comuna 1"}]
    holdout_df = create_df(spark, rows, schemas.CLEAN_LISTINGS)
    assert_same_rows(
        build_comuna_model(holdout_df, str(tmp_path)), [(5, "Comuna 1", True, None)]
    )


def test_segments_are_compact_converged_ordered_and_deterministic(
    spark, sample_dir, tmp_path
):
    segmented_df = models.market_segments(spark, sample_dir)
    area, price, segment = np.array(
        [row[1:] for row in segmented_df.collect()], float
    ).T
    points = np.log([area, price / area]).T
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[segment == label].mean(axis=0) for label in range(1, 7)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(points)), segment.astype(int) - 1
    ]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.98
    assert assigned_sq_distances.sum() <= (points**2).sum() / 3
    assert (np.diff(centroids[:, 0]) > 0).all()

    repartitioned_df = load(spark, sample_dir, "published_listings").repartition(5)
    assert_same_rows(build_segments(repartitioned_df, str(tmp_path)), segmented_df)
    centroids_df = segmented_df.groupBy("segment_no").agg(
        F.count("*"), F.exp(F.avg(F.ln("area_m2")))
    )
    assert_same_rows(
        Table(spark, f"{tmp_path}/segments").read().drop("price_per_m2"), centroids_df
    )


@pytest.mark.parametrize(
    "flats",
    [
        [],
        [(40, 500)] * 3,
        [(40, 400), (50, 500), (60, 600)],
        [(40, 500 + cents / 100) for cents in range(5)] + [(900, 90_000)] * 50,
    ],
)
def test_segment_count_matches_distinct_points_in_small_inputs(spark, tmp_path, flats):
    rows = [
        {"area_m2": area, "price": price}
        for area, price in [*flats, (40, 99), (None, 500)]
    ]
    assignments = build_segments(
        create_df(spark, rows, schemas.CLEAN_LISTINGS), str(tmp_path)
    ).collect()
    assert len(assignments) == len(flats)
    assert {row.segment_no for row in assignments} == set(range(1, len(set(flats)) + 1))


def test_segmentation_raises_when_not_converged(spark, sample_dir, monkeypatch):
    monkeypatch.setattr("rentlens.models.segments._MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        models.market_segments(spark, sample_dir)


def test_usd_price_classifier_beats_fixed_thresholds(spark, tmp_path):
    rng, ads, labels = random.Random(0), [], {}
    for listing_id in range(3_000):
        area = rng.randint(18, 220)
        rent = 11 * area * rng.lognormvariate(0, 0.3)
        (label,) = rng.choices(["peso ad", *PRICE_CLASSES], [50, 35, 7, 7, 1])
        prices = {
            "rent": rent,
            "sale": rent * 190,
            "placeholder": rng.choice([1, 9_999_999_999]),
        }
        labels[listing_id] = label
        ads.append(
            {
                "id": listing_id,
                "title": rng.choice(
                    ["Venta" if label == "sale" else "Alquiler", "Alquiler", None]
                ),
                "price": round(prices.get(label, rent * 1410)),
                "currency": "$" if label == "peso ad" else "USD",
                "area_m2": area if listing_id % 8 else None,
                "rooms": area // 30,
            }
        )
    predictions = detect_sale_ads(
        create_df(spark, ads, schemas.LISTING), str(tmp_path)
    ).collect()
    assert {row.id for row in predictions} == {
        n for n, label in labels.items() if label != "peso ad"
    }
    model_accuracy = np.mean([row.kind == labels[row.id] for row in predictions])
    baseline_accuracy = np.mean(
        [row.kind_by_limits == labels[row.id] for row in predictions]
    )
    assert model_accuracy >= 0.99 and baseline_accuracy < 0.95


@pytest.mark.parametrize(
    ("n_flats", "n_crowded"), [(1_500, 0), (4_500, 1_500), (30_000, 10_000)]
)
def test_matches_near_duplicate_ads_with_high_precision_and_recall(
    spark, tmp_path, n_flats, n_crowded
):
    rng, ads = random.Random(0), []
    vocabulary = [
        stem + suffix
        for stem in ("balc", "pati", "lumi", "coch")
        for suffix in "abcdefghij"
    ]
    for flat_id in range(n_flats):
        street = f"Calle{'abcdefghijkl'[flat_id % 12]}"
        street_number = rng.randint(101, 499)
        if flat_id < n_crowded:
            street = "Rivadavia"
            street_number = 1200 + street_number % 100
        addresses = [
            f"{street} {street_number}",
            f"Av. {street} al {street_number // 100}00",
        ]
        area, words = rng.randint(25, 120), rng.sample(vocabulary, 6)
        rent, expenses = (
            area * cost_per_m2 * rng.lognormvariate(0, 0.3)
            for cost_per_m2 in (11, 2_500)
        )
        for advertiser in range(rng.choice([1, 1, 2, 3])):
            in_pesos = rng.random() < 0.5
            ads.append(
                {
                    "id": 10 * flat_id + advertiser,
                    "address": rng.choice(addresses),
                    "title": " ".join([*rng.sample(words, 5), rng.choice(vocabulary)]),
                    "price": round(
                        rent * rng.uniform(0.97, 1.03) * (1410 if in_pesos else 1)
                    ),
                    "currency": "$" if in_pesos else "USD",
                    "expenses": round(expenses * rng.uniform(0.98, 1.02)),
                    "area_m2": round(area * rng.uniform(0.99, 1.01)),
                    "rooms": area // 25,
                }
            )
    assignments = match_flats(
        create_df(spark, ads, schemas.LISTING), str(tmp_path)
    ).collect()

    def count_pairs(rows, key_fn) -> int:
        return sum(size * (size - 1) for size in Counter(map(key_fn, rows)).values())

    for subset in filter(
        None, (assignments, [ad for ad in assignments if ad.id // 10 < n_crowded])
    ):
        true_positives = count_pairs(subset, lambda ad: (ad.flat_id, ad.id // 10))
        assert true_positives / count_pairs(subset, lambda ad: ad.flat_id) >= 0.95
        assert true_positives / count_pairs(subset, lambda ad: ad.id // 10) >= 0.9


def test_identical_ads_need_more_than_address_to_match(spark, tmp_path):
    details = {
        "title": "luminoso con balcon",
        "price": 500,
        "currency": "USD",
        "area_m2": 40,
    }
    templates = [
        {"address": "Av. Rivadavia al 1200"},
        {"address": "Lavalle 815 piso 3"},
        {"address": "Sarmiento 938", "rooms": 2, **details},
    ]
    ads = [{"id": listing_id, **templates[listing_id // 3]} for listing_id in range(9)]
    assignments = (
        match_flats(create_df(spark, ads, schemas.LISTING), str(tmp_path))
        .sort("id")
        .collect()
    )
    assert [ad.flat_id for ad in assignments] == [0, 1, 2, 3, 4, 5, 6, 6, 6]


def test_matching_bounds_bytes_written_per_ad(spark, many_partitions, tmp_path):
    rng = random.Random(0)
    vocabulary = [
        stem + suffix
        for stem in ("balc", "pati", "lumi", "coch")
        for suffix in "abcdefghij"
    ]
    # Synthetic ads: half in address blocks of 15, which are not split, and half in blocks of 60.
    addresses = [f"Lavalle {n // 15}50" for n in range(6_000)]
    addresses += [f"Sarmiento {n // 60}50" for n in range(6_000)]
    ads = [
        {
            "id": listing_id,
            "address": address,
            "title": " ".join(rng.sample(vocabulary, 5)),
            "price": rng.randint(300, 1_500),
            "currency": "USD",
            "area_m2": rng.randint(25, 120),
        }
        for listing_id, address in enumerate(addresses)
    ]
    with own_stages(spark) as get_stages:
        assert match_flats(
            create_df(spark, ads, schemas.LISTING), str(tmp_path)
        ).count() == len(ads)
    bytes_written = sum(
        s.shuffleWriteBytes() + s.diskBytesSpilled() + s.outputBytes()
        for s in get_stages()
    )
    assert bytes_written / len(ads) < 2_500


def test_compares_all_pairs_in_unsplittable_block(spark, tmp_path):
    flat = {
        "address": "Sarmiento 938",
        "title": "luminoso con balcon",
        "rooms": 2,
        "area_m2": 40,
    }
    ads = [
        {**flat, "id": n, "price": 500 + n / 100, "currency": "USD"} for n in range(40)
    ]
    with mock.patch.object(
        same_flat, "_learn_weights", wraps=same_flat._learn_weights
    ) as learn_spy:
        match_flats(create_df(spark, ads, schemas.LISTING), str(tmp_path))
    candidate_pairs_df = learn_spy.call_args.args[0].selectExpr(
        "least(a, b)", "greatest(a, b)"
    )
    assert_same_rows(candidate_pairs_df, combinations(range(40), 2))


@pytest.mark.query("sale_ad_detection")
def test_every_usd_price_is_classified(result, data_dir):
    usd_ads_sql = """
        SELECT id, price FROM raw_listings WHERE rtrim(currency) ILIKE 'usd' AND price IS NOT NULL
    """
    assert_same_rows(result.select("id", "price"), run_sql(usd_ads_sql, data_dir))
    assert {row.kind for row in result.collect()} <= set(PRICE_CLASSES)


@pytest.mark.query("same_flat_matching")
def test_every_ad_is_assigned_to_a_flat(result, data_dir):
    expected_ids = run_sql(
        "SELECT DISTINCT id FROM raw_listings WHERE id IS NOT NULL", data_dir
    )
    assert_same_rows(result.select("id"), expected_ids)
