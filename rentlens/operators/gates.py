"""Row-level quality checks and a drift test that a clean table must pass to reach the dashboard."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions.geography import MAP_UNIT_COLUMNS, map_unit
from rentlens.functions.text import digest, normalize_name_literal, normalize_name
from rentlens.operators.cleaning import duplicate_key
from rentlens.operators.joins import materialized_lookup_join
from rentlens.operators.places import assign_comuna, assign_state
from rentlens.operators.running import with_running_aggregates
from rentlens.settings import DOLLARS, CleaningSettings, ComunaRule
from rentlens.sources.scratch import materialize

CHECKS = ("currency", "price", "area", "gaps", "state", "comuna", "duplicate")
DRIFT_FIELDS = ("price", "area_m2", "expenses")


def with_failed_checks(
    listings: DataFrame, comunas: Sequence[ComunaRule], settings: CleaningSettings
) -> DataFrame:
    """Add a `failed_checks` array with the names of the `CHECKS` that each row fails."""
    key_hash = digest(*duplicate_key())
    duplicate_counts = (
        listings.groupBy(key_hash.alias("wording")).count().filter("count > 1")
    )
    with_counts = materialized_lookup_join(
        listings, duplicate_counts, {"wording": key_hash}
    ).withColumn("stored", F.struct(*listings.columns))
    failure_conditions = {
        "currency": ~normalize_name("currency").eqNullSafe(
            normalize_name_literal(DOLLARS)
        ),
        "price": F.col("price") > settings.max_usd_rent,
        "area": F.col("area_m2") < settings.min_area_m2,
        "gaps": F.greatest(
            *map(F.isnull, ("area_m2", "expenses", "rooms", "bedrooms"))
        ),
        "state": ~normalize_name("state").eqNullSafe(normalize_name("stored.state")),
        "comuna": ~normalize_name("comuna").eqNullSafe(normalize_name("stored.comuna")),
        "duplicate": F.isnotnull("count"),
    }
    failed_checks = F.array_compact(
        F.array(*(F.when(failure_conditions[name], name) for name in CHECKS))
    )
    classified = assign_comuna(assign_state(with_counts), comunas)
    return classified.select("stored.*", failed_checks.alias("failed_checks"))


def check_summary(quarantine: DataFrame, rows_checked: int) -> DataFrame:
    """Return the count and lowest id of quarantined rows for each check and overall (`any`)."""
    failures = quarantine.selectExpr(
        "explode(array_append(failed_checks, 'any'))", "id", "1L"
    )
    zero_counts = quarantine.sparkSession.range(1).select(
        F.explode(F.lit([*CHECKS, "any"])), F.lit(None), F.lit(0)
    )
    return (
        failures.union(zero_counts)
        .toDF("check_name", "id", "failed")
        .groupBy("check_name")
        .agg(
            F.lit(rows_checked).cast("bigint").alias("rows_checked"),
            F.sum("failed").alias("rows_failed"),
            F.min("id").alias("example_id"),
        )
    )


def market_drift(old: DataFrame, new: DataFrame, threshold: Decimal) -> DataFrame:
    """Compute the Kolmogorov-Smirnov `distance` between two tables per field and geographic level.

    The distance is the maximum absolute difference between the old and new empirical CDFs, or null
    if either table has no values. `within_limit` compares it to `threshold` without rounding.
    """
    stack_args = ", ".join(f"'{name}', {name}" for name in DRIFT_FIELDS)
    group_cols = ["level", *MAP_UNIT_COLUMNS, "field_name"]
    value_cols = ["field_name", "amount"]
    combined = old.withColumn("is_old", F.lit(True)).unionByName(
        new.withColumn("is_old", F.lit(False))
    )
    counts = (
        combined.withColumn("unit", map_unit())
        .selectExpr(
            *MAP_UNIT_COLUMNS,
            "is_old",
            f"stack({len(DRIFT_FIELDS)}, {stack_args}) AS (field_name, v)",
        )
        .withColumn("amount", F.zeroifnull("v"))
        .groupingSets(
            [[*value_cols, *MAP_UNIT_COLUMNS[:depth]] for depth in range(3)],
            *value_cols,
            *MAP_UNIT_COLUMNS,
        )
        .agg(
            F.grouping_id().alias("level"),
            F.expr("count_if(is_old AND v IS NOT NULL) AS old"),
            F.expr("count_if(NOT is_old AND v IS NOT NULL) AS new"),
        )
    )
    # Emit the market-wide rows even if both tables are empty.
    market_rows = old.sparkSession.sql(
        f"SELECT explode(array{DRIFT_FIELDS}) AS field_name, 3L AS level"
    )
    counts = counts.unionByName(market_rows, allowMissingColumns=True)
    counts = materialize(counts.fillna(0, ["amount", "old", "new"]))

    def multiply_sql(a: str, b: str) -> str:
        return f"CAST({a} AS DECIMAL(15)) * CAST({b} AS DECIMAL(15))"

    cdf_diff_sql = f"{multiply_sql('old_before + old', 'new_total')} - {multiply_sql('new_before + new', 'old_total')}"
    denominator_sql = multiply_sql("old_values", "new_values")
    return (
        with_running_aggregates(counts, group_cols, ["amount"], ["old", "new"])
        .fillna(0, ["old_before", "new_before"])
        .groupBy(*group_cols)
        .agg(
            F.max("old_total").alias("old_values"),
            F.max("new_total").alias("new_values"),
            F.expr(f"max(abs({cdf_diff_sql})) AS gap"),
        )
        .selectExpr(
            "CASE level WHEN 0 THEN 'unit' WHEN 1 THEN 'state' ELSE 'all' END AS geo_level",
            *group_cols[1:],
            "old_values",
            "new_values",
            f"try_divide(double(gap), double({denominator_sql})) AS distance",
            f"{denominator_sql} > 0 AND gap <= {denominator_sql} * {threshold:f}BD AS within_limit",
        )
    )
