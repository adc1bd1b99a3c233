"""Approximate statistics with known error: sketches, samples and confidence intervals."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions.geography import MAP_UNIT_COLUMNS, map_unit
from rentlens.functions.measures import price_per_m2
from rentlens.operators.joins import lookup_join
from rentlens.operators.market import kpi_measures
from rentlens.operators.quantiles import Distribution
from rentlens.settings import CAPITAL, SUBURBS
from rentlens.sources.scratch import materialize
from rentlens.sources.small import collect_at_most, create_small_dataframe


def approx_unit_medians(listings: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Compute KPI medians per map unit in one pass, with a rank error of at most `1 / accuracy`."""
    medians = (
        F.percentile_approx(value.cast("double"), 0.5, accuracy).alias(name)
        for name, value in kpi_measures().items()
    )
    by_unit = listings.groupBy("state", map_unit().alias("unit"))
    return by_unit.agg(F.count("*").alias("listings"), *medians)


def approx_distinct_listings(snapshots: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate daily and rolling 28-day distinct listings, per region and overall (null region).

    One scan builds a HyperLogLog sketch per region and day; all rollups merge those sketches.
    The default sketch size has a standard error of 0.8%.
    """
    daily_sketches = (
        snapshots.filter("id IS NOT NULL")
        .groupBy("region", F.expr("date(fecha_scrape) AS scrape_day"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("id"), sketch_bits).alias("ids"),
        )
        .groupingSets(
            [["region", "scrape_day"], ["scrape_day"]], "region", "scrape_day"
        )
        .agg(F.sum("row_count").alias("row_count"), F.hll_union_agg("ids").alias("ids"))
    )
    region_window = Window.partitionBy("region").orderBy(F.unix_date("scrape_day"))
    rolling_window = region_window.rangeBetween(-27, 0)
    return daily_sketches.withColumns(
        {
            "ids_day": F.hll_sketch_estimate("ids"),
            "ids_28d": F.hll_sketch_estimate(
                F.hll_union_agg("ids").over(rolling_window)
            ),
        }
    ).drop("ids")


def scatter_sample(listings: DataFrame, size: int = 200, seed: int = 0) -> DataFrame:
    """Uniformly sample up to `size` listings with a known area per map unit, with sample weights.

    Each row gets an exponentially distributed key from a hash of its values, which makes the sample
    deterministic, and the smallest keys are selected. For a row with more than `size` copies, only
    the smallest keys are generated, by summing the spacings between order statistics.
    """

    def sample_key_sql(index_col: str) -> str:
        hash_bits = (
            f"shiftrightunsigned(xxhash64({seed}, id, area_m2, price, {index_col}), 11)"
        )
        return f"-ln(({hash_bits} + 1) / pow(2, 53))"

    nth_key_sql = f"aggregate(sequence(1, copy), 0D, (at, i) -> at + {sample_key_sql('i')} / (copies - i + 1))"
    point_cols = [*MAP_UNIT_COLUMNS, "id", "area_m2", "price"]
    with_area = listings.filter("area_m2 IS NOT NULL").withColumn("unit", map_unit())
    rank_window = Window.partitionBy(*MAP_UNIT_COLUMNS).orderBy("lot", *point_cols[2:])
    sampled = (
        with_area.groupBy(*point_cols)
        .agg(F.count("*").alias("copies"))
        .withColumn("copy", F.expr(f"explode(sequence(1, least(copies, {size})))"))
        .withColumn(
            "lot",
            F.expr(f"if(copies <= {size}, {sample_key_sql('copy')}, {nth_key_sql})"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= size)
    )
    weight = F.expr(f"count(*) / least(count(*), {size}) AS sample_weight")
    return lookup_join(
        sampled.select(point_cols),
        with_area.groupBy(*MAP_UNIT_COLUMNS).agg(weight),
        MAP_UNIT_COLUMNS,
    )


def _resampled_middle_ranks(
    num_rows: int, num_resamples: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the two ranks that define the median, for the original data and then each resample.

    A bootstrap resample selects the ranks `floor(num_rows * u)` for uniform variates `u`. Their
    middle order statistics follow beta distributions, so no resample has to be generated in full.
    """
    lower_rank = (num_rows - 1) // 2
    upper_rank = num_rows // 2
    lower_u = upper_u = rng.beta(lower_rank + 1, num_rows - lower_rank, num_resamples)
    if upper_rank > lower_rank:
        upper_u = lower_u + (1 - lower_u) * rng.beta(
            1, num_rows - upper_rank, num_resamples
        )
    resampled = np.minimum(
        (np.stack([lower_u, upper_u]) * num_rows).astype(np.int64), num_rows - 1
    )
    return np.column_stack([(lower_rank, upper_rank), resampled])


def premium_interval(
    listings: DataFrame,
    confidence: float = 0.95,
    num_resamples: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Estimate the capital's price premium per m² with a bootstrap confidence interval.

    Listings are ranked once. Only values at the sampled ranks are collected, at most two per resample.
    """
    spark = listings.sparkSession
    states = [CAPITAL, SUBURBS]
    schema = "premium double, premium_low double, premium_high double"
    null_result = create_small_dataframe(spark, [(None, None, None)], schema)
    with_area = listings.filter(F.col("state").isin(states)).filter("area_m2 > 0")
    # A resampled median falls outside this margin of ten standard deviations with probability 1e-22.
    margin_sql = "ceil(5 * sqrt(ranks_total))"
    central_ranks = materialize(
        Distribution(with_area, ["state"], {"value": price_per_m2()}, margin=margin_sql)
        .ranked.selectExpr(
            "*",
            f"greatest(ranks_before, ranks_total DIV 2 - {margin_sql}) AS low",
            f"least(ranks_before + ranks - 1, ranks_total DIV 2 + {margin_sql}) AS high",
        )
        .filter("low <= high")
        .selectExpr(
            "state", "ranks_total", "explode(sequence(low, high)) AS rank", "value"
        )
    )
    row_counts = dict(
        collect_at_most(
            central_ranks.select("state", "ranks_total").distinct(), 2, "states"
        )
    )
    if len(row_counts) < len(states):
        return null_result

    rng, medians = np.random.default_rng(seed), []
    for state in states:
        ranks = _resampled_middle_ranks(row_counts[state], num_resamples, rng)
        unique_ranks, inverse = np.unique(ranks, return_inverse=True)
        matched = central_ranks.filter(F.col("state") == state).join(
            spark.createDataFrame(pa.table({"rank": unique_ranks})), "rank"
        )
        values = np.sort(
            [
                row.value
                for row in collect_at_most(matched, len(unique_ranks), "drawn ranks")
            ]
        )
        medians.append(values[inverse].reshape(ranks.shape).mean(axis=0))
    capital, suburbs = medians
    if suburbs[0] == 0:
        return null_result
    premium, *resampled = capital[suburbs != 0] / suburbs[suburbs != 0] - 1
    bounds = np.quantile(resampled, [(1 - confidence) / 2, (1 + confidence) / 2])
    return create_small_dataframe(spark, [(premium, *bounds)], schema)
