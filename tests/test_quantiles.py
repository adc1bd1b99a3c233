import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rentlens import schemas
from rentlens.operators.quantiles import Distribution, rollup_levels
from rentlens.operators.running import with_running_aggregates
from tests.support import assert_same_rows, create_df

SCHEMA = schemas.struct(key=schemas.TEXT, amount=schemas.DOUBLE, times=schemas.LONG)
AMOUNTS = st.none() | st.sampled_from([0.0, 500.0, 500.01]) | st.floats(-1e9, 1e9)
KEYS = st.sampled_from([None, "a", "b"])
ROWS = st.lists(st.tuples(KEYS, AMOUNTS, st.integers(1, 4)), max_size=60)


def create_amounts_df(spark, rows):
    return create_df(
        spark, [dict(zip(SCHEMA.names, row, strict=True)) for row in rows], SCHEMA
    )


def compute_reference_summary(rows) -> tuple:
    values = [
        amount
        for _, amount, weight in rows
        if amount is not None
        for _ in range(weight)
    ]
    quantiles = (
        (np.median(values), np.quantile(values, 0.9)) if values else (None, None)
    )
    return sum(weight for _, _, weight in rows), len(values), *quantiles


@settings(max_examples=15, deadline=None, derandomize=True)
@given(rows=ROWS)
def test_weighted_percentiles_match_numpy_at_every_rollup_level(spark, rows):
    distribution = Distribution(
        create_amounts_df(spark, rows),
        ["key"],
        {"x": "amount"},
        weight="times",
        levels=rollup_levels(["key"]),
        percents=[50, 90],
    )
    result_df = distribution.agg(
        rows=distribution.rows(),
        known=distribution.count("x"),
        median=distribution.median("x"),
        p90=distribution.percentile("x", 90),
    )
    expected_groups = [
        (k, 0, *compute_reference_summary([r for r in rows if r[0] == k]))
        for k in {row[0] for row in rows}
    ]
    assert_same_rows(
        result_df, [*expected_groups, (None, 1, *compute_reference_summary(rows))]
    )


def test_tightly_clustered_values_are_pruned_before_single_task_ranking(spark):
    # A single outlier in the same bucket makes the first pruning pass ineffective.
    amount_expr = "if(id = 0, 500.4D, 500 + id / 1e12) AS amount"
    df = spark.range(1_000_001).selectExpr(
        "id % 2 AS key", amount_expr, "double(NULL) AS unknown"
    )
    measures = {"x": "amount", "y": "unknown"}
    distribution = Distribution(
        df, ["key"], measures, levels=rollup_levels(["key"]), percents=[50, 90]
    )
    assert distribution.ranked.count() < 5_000
    amounts = np.append(500.4, 500 + np.arange(1, 1_000_001) / 1e12)
    actual_rows = (
        distribution.medians(p90=distribution.percentile("x", 90)).sort("key").collect()
    )
    for row, group_amounts in zip(
        actual_rows, (amounts, amounts[::2], amounts[1::2]), strict=True
    ):
        assert (row.x, row.y) == (np.median(group_amounts), None)
        assert row.p90 == pytest.approx(
            np.quantile(group_amounts, 0.9), abs=1e-13, rel=0
        )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("aggregate", [sum, max])
def test_running_aggregates_accumulate_across_buckets(spark, aggregate):
    rng = np.random.default_rng(0)
    amounts = np.sort(
        np.concatenate([rng.normal(0, 1e6, 200), rng.normal(500, 1, 200)])
    ).tolist()
    values = rng.integers(-50, 500, len(amounts)).tolist()
    df = create_amounts_df(
        spark, [(None, *row) for row in zip(amounts, values, strict=True)]
    ).repartition(7)
    result_df = with_running_aggregates(
        df, ["key"], ["amount"], ["times"], aggregate.__name__
    )
    assert_same_rows(
        result_df.select("amount", "times_before", "times_total"),
        [
            (a, aggregate(values[:n]) if n else None, aggregate(values))
            for n, a in enumerate(amounts)
        ],
    )
