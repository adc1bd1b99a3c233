"""Data quality checks for listings: column profiles, duplicates, outliers and imputation error."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions.geography import PLACE_COLUMNS, place_keys
from rentlens.operators.cleaning import duplicate_key
from rentlens.operators.joins import materialized_lookup_join, lookup_join
from rentlens.operators.quantiles import Distribution
from rentlens.schemas import TEXT
from rentlens.sources.scratch import materialize
from rentlens.sources.small import create_small_dataframe

_PLACE_FIELD_KEYS = (*PLACE_COLUMNS, "field_name")


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile text and numeric columns: missing values, exact cardinality, top frequency and range.

    All columns are counted in one scan and one shuffle.
    """
    is_text_by_column = {field.name: field.dataType == TEXT for field in df.schema}
    stack_args = ", ".join(
        f"'{name}', string({name if is_text else 'NULL'}),"
        f" CAST({'NULL' if is_text else name} AS DECIMAL(21, 2))"
        for name, is_text in is_text_by_column.items()
    )
    value_counts = (
        df.selectExpr(
            f"stack({len(is_text_by_column)}, {stack_args}) AS (column_name, text, number)"
        )
        .groupBy("column_name", "text", "number")
        .agg(F.count("*").alias("copies"))
    )
    # Add a zero-count row per column so that an empty table still produces a profile.
    placeholders = create_small_dataframe(
        df.sparkSession,
        [(name, is_text, 0) for name, is_text in is_text_by_column.items()],
        "column_name string, is_text boolean, copies bigint",
    )
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .withColumn("is_null", F.expr("text IS NULL AND number IS NULL"))
        .groupBy("column_name")
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("sum(if(is_null, copies, 0)) AS null_count"),
            F.expr("count_if(NOT is_null) AS distinct_count"),
            F.expr("max(if(is_null, 0, copies)) AS top_count"),
            F.expr(
                "if(max(is_text), sum(if(text = '', copies, 0)), NULL) AS empty_count"
            ),
            F.expr("max(length(text)) AS max_length"),
            F.expr("min(number) AS min_value"),
            F.expr("max(number) AS max_value"),
        )
    )


def duplicate_groups(listings: DataFrame) -> DataFrame:
    """Summarize the groups of rows that deduplication merges.

    Many distinct prices or areas indicate that a group contains different apartments.
    """
    return (
        listings.groupBy(*duplicate_key())
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT id) AS distinct_ids"),
            F.expr("count(DISTINCT price) AS distinct_prices"),
            F.expr("count(DISTINCT area_m2) AS distinct_areas"),
            F.expr("if(bool_or(id IS NULL), NULL, min(id)) AS kept_id"),
        )
        .filter("row_count > 1")
    )


def find_outliers(
    listings: DataFrame, min_group_size: int = 20, mad_threshold: int = 10
) -> DataFrame:
    """Find rent, expense and area outliers using the median absolute deviation (MAD).

    An outlier is more than `mad_threshold` MADs from its neighborhood's median. Neighborhoods need
    at least `min_group_size` values and a nonzero MAD. Deviations are compared as exact decimals.
    """
    values = (
        listings.withColumns(place_keys())
        .unpivot(
            ["id", *PLACE_COLUMNS],
            ["price", "expenses", "area_m2"],
            "field_name",
            "field_value",
        )
        .filter("field_value IS NOT NULL")
    )
    value_dist = Distribution(values, _PLACE_FIELD_KEYS, {"value": "field_value"})
    medians = value_dist.agg(
        group_median=value_dist.exact_median("value").cast("decimal(19, 3)"),
        size=value_dist.rows(),
    ).filter(F.col("size") >= min_group_size)
    abs_deviations = materialized_lookup_join(
        values, medians, _PLACE_FIELD_KEYS, "inner"
    ).withColumn("distance", F.expr("abs(field_value - group_median)"))
    deviation_dist = Distribution(
        abs_deviations, _PLACE_FIELD_KEYS, {"distance": "distance"}
    )
    group_mads = deviation_dist.agg(
        group_mad=deviation_dist.exact_median("distance")
    ).filter("group_mad > 0")
    return (
        materialized_lookup_join(abs_deviations, group_mads, _PLACE_FIELD_KEYS, "inner")
        .filter(F.col("distance") > F.col("group_mad") * mad_threshold)
        .selectExpr(
            "id",
            *_PLACE_FIELD_KEYS,
            "field_value",
            "double(group_median) AS group_median",
            "double(group_mad) AS group_mad",
        )
    )


def _leave_one_out_median(middle: str) -> str:
    """Build the SQL expression for a group's median excluding one occurrence of `value`.

    Removing a value shifts all higher ranks by one, so the two middle values of the remainder
    are among the four values in the array column `middle`.
    """
    lower, upper = (
        f"if(value <= {middle}[{i}], {middle}[{i + 1}], {middle}[{i}])" for i in (0, 2)
    )
    return f"({lower} + {upper}) * 0.5"


def imputation_backtest(listings: DataFrame) -> DataFrame:
    """Measure the error of imputing each known value from the other listings, per city and field.

    This is exact leave-one-out cross-validation of imputation by location, in one ranking pass.
    """
    value_counts = materialize(
        listings.filter("city IS NOT NULL")
        .withColumns({**place_keys(), "surface_m2": F.col("area_m2")})
        .unpivot(list(PLACE_COLUMNS), ["surface_m2", "expenses"], "field_name", "value")
        .filter("value IS NOT NULL")
        .groupBy(*_PLACE_FIELD_KEYS, "value")
        .agg(F.count("*").alias("listings"))
    )
    city_field_keys = ["city", "field_name"]
    levels = [_PLACE_FIELD_KEYS, city_field_keys]
    value_dist = Distribution(
        value_counts,
        _PLACE_FIELD_KEYS,
        {"value": "value"},
        weight="listings",
        levels=levels,
        margin="1",
    )
    ranks = [
        f"(ranks_total - {offset}) DIV 2 + {step}"
        for offset in (2, 1)
        for step in (0, 1)
    ]
    middle_values = F.array(*(value_dist.at_rank("value", rank) for rank in ranks))
    median_candidates = materialize(
        value_dist.agg(middle=middle_values, size=value_dist.rows()).filter("size > 1")
    )
    neighborhood_candidates = median_candidates.filter("level = 0").selectExpr(
        *_PLACE_FIELD_KEYS, "middle AS nearby"
    )
    city_candidates = median_candidates.filter("level > 0").selectExpr(
        *city_field_keys, "middle AS city_wide"
    )
    predictions = ", ".join(map(_leave_one_out_median, ("nearby", "city_wide")))
    errors = (
        lookup_join(value_counts, neighborhood_candidates, _PLACE_FIELD_KEYS)
        .transform(lookup_join, city_candidates, city_field_keys, "inner")
        .withColumn("error", F.expr(f"double(abs(value - coalesce({predictions})))"))
    )
    mean_errors = errors.groupBy(*city_field_keys).agg(
        F.expr("sum(listings) AS tested"),
        F.expr("sum(error * listings) / sum(listings) AS mean_abs_error"),
    )
    error_dist = Distribution(
        errors, city_field_keys, {"median_abs_error": "error"}, weight="listings"
    )
    return mean_errors.join(error_dist.medians(), city_field_keys)
