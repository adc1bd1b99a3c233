"""Predict a flat's rent from its area, location, rooms, expenses and title words."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions.geography import place_keys
from rentlens.functions.text import normalize_name
from rentlens.models import log_linear
from rentlens.operators.quantiles import Distribution
from rentlens.operators.regression import regression_statistics, with_points
from rentlens.sources.tables import Table

_NUMERIC_FEATURES = ("log_area", "log_expenses")
# Numeric features are centred on a typical flat, so a missing value defaults to the typical one
# if the feature was never missing in the training data.
_TYPICAL_M2, _TYPICAL_EXPENSES = 50, 100


def _build_features(listings: DataFrame) -> DataFrame:
    numeric_df = listings.withColumns(
        {
            "log_area": F.ln(F.col("area_m2") / _TYPICAL_M2),
            "log_expenses": F.ln(F.col("expenses") / _TYPICAL_EXPENSES),
        }
    )
    tokens = log_linear.tokens(
        "title",
        state="state",
        city=normalize_name("city"),
        comuna=normalize_name("comuna"),
        neighborhood=normalize_name("neighborhood"),
        rooms="rooms",
        bedrooms="bedrooms",
        has_area=F.isnotnull("log_area"),
        has_expenses=F.isnotnull("log_expenses"),
    )
    return numeric_df.withColumns(
        {"tokens": tokens, "place": F.array(*place_keys().values())}
    )


def predict_rents(listings: DataFrame, output: str) -> DataFrame:
    """Add `predicted_price` using the model saved under `output`."""
    features = _build_features(listings)
    return log_linear.predict(
        features, _NUMERIC_FEATURES, f"{output}/model", "predicted_price", 0.01
    )


def build_rent_model(
    listings: DataFrame, output: str, sample_rows: int = log_linear.SAMPLE_ROWS
) -> DataFrame:
    """Train and save the `model`, and write its `predictions` for all listings.

    The `report` table compares its median relative error on the test set with that of an area-only
    linear baseline. `sample_rows` caps the sample used to fit the shared effects; per-place effects
    use all training rows.
    """
    spark = listings.sparkSession
    split_df = listings.withColumn("is_test", log_linear.is_held_out())
    train_df = split_df.filter("NOT is_test")
    log_linear.train(
        _build_features(train_df),
        "price",
        _NUMERIC_FEATURES,
        f"{output}/model",
        sample_rows,
    )
    predictions = Table(spark, f"{output}/predictions").replace(
        predict_rents(split_df, output).select(
            "id", "area_m2", "price", "is_test", "predicted_price"
        )
    )

    baseline = (
        with_points(train_df)
        .agg(F.struct(*regression_statistics("slope", "intercept")))
        .scalar()
    )
    test_df = predictions.filter("is_test AND price > 0 AND area_m2 IS NOT NULL")
    errors = Distribution(
        test_df.withColumn("line", baseline),
        [],
        {
            "model_error": F.expr("abs(predicted_price / price - 1)"),
            "size_line_error": F.expr(
                "abs((line.intercept + line.slope * area_m2) / price - 1)"
            ),
        },
    )
    Table(spark, f"{output}/report").replace(errors.medians(test_rows=errors.rows()))
    return predictions.drop("area_m2")
