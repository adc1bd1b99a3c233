"""Classify prices labelled as dollars, without training labels or fixed thresholds.

Ads priced in pesos are rentals and give the expected rent for each flat size. The ratio of a dollar
price to that rent falls into four classes: true rents near 1, sales near 150, mislabelled pesos
near the exchange rate, and uniformly distributed placeholders. A four-component mixture model, with
per-class rates of sale and rental keywords, is fitted by expectation maximisation (EM) to a
histogram of the log ratios, whose size does not depend on the number of ads.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions.measures import is_currency
from rentlens.functions.text import plain_text
from rentlens.operators.cleaning import is_mislabelled, is_price_outlier
from rentlens.operators.joins import lookup_join
from rentlens.operators.quantiles import Distribution, rollup_levels
from rentlens.settings import DOLLARS, PESOS, CleaningSettings
from rentlens.sources.scratch import materialize
from rentlens.sources.small import collect_at_most, create_small_dataframe
from rentlens.sources.tables import Table

PRICE_CLASSES = ("rent", "pesos", "sale", "placeholder")
_SELLING = r"\b(venta|vend[eo])\b"
_LETTING = r"\balquil"
_STEP, _MAX_STEPS = 0.05, 400
_PLACEHOLDER_DENSITY = 1 / (2 * _STEP * _MAX_STEPS)
_PRICE_TO_RENT_RATIO = 150


def _with_expected_rent(
    listings: DataFrame, settings: CleaningSettings, min_ads: int
) -> DataFrame:
    """Return the dollar-priced ads with their `expected_rent` and histogram bin columns."""
    size_bin = f"""CASE
        WHEN area_m2 >= {settings.min_area_m2} THEN concat('area ', floor(4 * ln(area_m2)))
        ELSE concat('rooms ', rooms)
    END"""
    priced_ads = listings.filter("price IS NOT NULL").withColumn(
        "size", F.expr(size_bin)
    )
    peso_ads = priced_ads.filter(is_currency("currency", PESOS) & (F.col("price") > 0))
    rent_usd = F.col("price").cast("double") / float(settings.ars_per_usd)
    rents = Distribution(
        peso_ads, ["size"], {"rent": rent_usd}, levels=rollup_levels(["size"])
    )
    medians = materialize(rents.medians(ads=rents.rows()))
    size_medians = medians.filter(f"level = 0 AND ads >= {min_ads}").select(
        "size", "rent"
    )
    overall_median = medians.filter("level = 1").select("rent").scalar()
    ratio_bin = f"round(ln(greatest(price, 0.01) / expected_rent) / {_STEP})"
    title = F.coalesce(plain_text("title"), F.lit(""))
    return (
        lookup_join(
            priced_ads.filter(is_currency("currency", DOLLARS)), size_medians, ["size"]
        )
        .withColumn("expected_rent", F.coalesce("rent", overall_median))
        .withColumns(
            {
                "step": F.expr(
                    f"int(sign({ratio_bin}) * least(abs({ratio_bin}), {_MAX_STEPS}))"
                ),
                "selling": title.rlike(_SELLING),
                "letting": title.rlike(_LETTING),
            }
        )
    )


def _fit_mixture(
    histogram: np.ndarray, exchange_rate: float
) -> tuple[np.ndarray, list[tuple]]:
    """Fit the mixture by EM and return each bin's class posteriors and each class's parameters."""
    log_ratio = histogram[:, :1] * _STEP
    keywords = histogram[:, 1:3]
    counts = histogram[:, 3:]
    init_mean = np.array([0, math.log(exchange_rate), math.log(_PRICE_TO_RENT_RATIO)])
    mean, variance = init_mean, np.full(3, 0.25)
    prior = np.array([0.8, 0.08, 0.08, 0.04])
    keyword_prob = np.full((4, 2), 0.5)
    # Mislabelled pesos are rents too, so the two classes share their mean offset and variance.
    pooling = np.array([[1, 1, 0], [1, 1, 0], [0, 0, 1]])
    for _ in range(100):
        gaussian = np.exp(-((log_ratio - mean) ** 2) / (2 * variance)) / np.sqrt(
            2 * np.pi * variance
        )
        density = np.hstack([gaussian, np.full_like(log_ratio, _PLACEHOLDER_DENSITY)])
        keyword_likelihood = np.exp(
            keywords @ np.log(keyword_prob.T)
            + (1 - keywords) @ np.log(1 - keyword_prob.T)
        )
        posterior = prior * density * keyword_likelihood
        posterior /= posterior.sum(axis=1, keepdims=True)

        # One pseudo-observation at each class's initial values keeps empty classes stable.
        weights = posterior * counts
        totals = weights.sum(axis=0)
        support = pooling @ totals[:3] + 1
        mean = (
            init_mean
            + pooling @ (weights[:, :3] * (log_ratio - init_mean)).sum(axis=0) / support
        )
        variance = (
            pooling @ (weights[:, :3] * (log_ratio - mean) ** 2).sum(axis=0) + 0.25
        ) / support
        prior = (totals + 1) / (totals.sum() + len(PRICE_CLASSES))
        keyword_prob = (weights.T @ keywords + 1) / (totals[:, None] + 2)
    median_ratio = [*np.exp(mean), None]
    stddev = [*np.sqrt(variance), None]
    return posterior, list(
        zip(PRICE_CLASSES, prior, median_ratio, stddev, *keyword_prob.T, strict=True)
    )


def detect_sale_ads(
    listings: DataFrame,
    output: str,
    settings: CleaningSettings = CleaningSettings(),
    min_ads_per_size: int = 5,
) -> DataFrame:
    """Return each dollar-priced ad's most probable class (`kind`) and its threshold-based class.

    A price is compared with the median peso rent of its size bin, falling back to the median of all
    peso ads if the bin has fewer than `min_ads_per_size` of them.

    The mixture parameters are written to the `kinds` table. Without any peso ads, `kind` is null.
    """
    spark = listings.sparkSession
    bin_cols = ["step", "selling", "letting"]
    ads = _with_expected_rent(listings, settings, min_ads_per_size)
    counts = ads.groupBy(*bin_cols).count().filter("step IS NOT NULL")
    histogram = sorted(collect_at_most(counts, 4 * (2 * _MAX_STEPS + 1), "histogram"))
    posterior, class_params = _fit_mixture(
        np.array(histogram, float).reshape(-1, 4), settings.ars_per_usd
    )
    Table(spark, f"{output}/kinds").replace(
        create_small_dataframe(
            spark,
            class_params,
            "kind string, share double, price_in_rents double, log_spread double,"
            " says_selling double, says_letting double",
        )
    )
    predictions = create_small_dataframe(
        spark,
        [
            (*row[:3], PRICE_CLASSES[p.argmax()], p.max())
            for row, p in zip(histogram, posterior, strict=True)
        ],
        "step int, selling boolean, letting boolean, kind string, probability double",
    )
    threshold_class = F.when(is_mislabelled(settings), "pesos").when(
        is_price_outlier(settings), "sale"
    )
    return lookup_join(ads, predictions, bin_cols).select(
        "id",
        "price",
        "expected_rent",
        "kind",
        "probability",
        threshold_class.otherwise("rent").alias("kind_by_limits"),
    )
