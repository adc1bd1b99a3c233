"""Predict a flat's area from rooms, rent, expenses, location and title, to impute missing values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions.measures import dollar_value
from rentlens.functions.text import plain_text
from rentlens.models import log_linear
from rentlens.operators.joins import lookup_join
from rentlens.operators.quantiles import Distribution
from rentlens.settings import CleaningSettings
from rentlens.sources.scratch import materialize
from rentlens.sources.tables import Table

_NUMERIC_FEATURES = ("log_rent", "log_expenses", "log_rent_alone", "log_expenses_alone")
_RAW_PLACE_COLUMNS = ("district", "neighborhood")
# Numeric features are relative to a typical flat, the fallback for nulls not seen in training.
_TYPICAL_RENT, _TYPICAL_EXPENSES = 500, 100


def _build_features(raw: DataFrame, settings: CleaningSettings) -> DataFrame:
    """Add model features. Rent and expenses get extra terms where room counts are missing.

    They are more predictive of area in that case.
    """
    rent_usd = dollar_value("price", "currency", settings.ars_per_usd)
    expenses_usd = F.col("expenses").cast("double") / float(settings.ars_per_usd)
    features = raw.withColumns(
        {
            "log_rent": F.ln(rent_usd / _TYPICAL_RENT),
            "log_expenses": F.ln(expenses_usd / _TYPICAL_EXPENSES),
        }
    )
    layout_missing = F.expr("rooms IS NULL AND bedrooms IS NULL")
    location = {name: F.trim(plain_text(name)) for name in _RAW_PLACE_COLUMNS}
    tokens = log_linear.tokens(
        "title",
        **location,
        rooms="rooms",
        bedrooms="bedrooms",
        layout=F.expr("string(array(rooms, bedrooms))"),
        gaps=F.concat_ws(
            "/", layout_missing, F.isnull("log_rent"), F.isnull("log_expenses")
        ),
    )
    interactions = {
        f"{name}_alone": F.when(layout_missing, F.col(name))
        for name in _NUMERIC_FEATURES[:2]
    }
    return features.withColumns(
        {"tokens": tokens, "place": F.array(*location.values()), **interactions}
    )


def predict_areas(
    raw: DataFrame, output: str, settings: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Add `predicted_m2` using the model saved under `output`."""
    features = _build_features(raw, settings)
    min_area = settings.min_area_m2
    return log_linear.predict(
        features, _NUMERIC_FEATURES, f"{output}/model", "predicted_m2", min_area
    )


def _evaluate_predictions(predictions: DataFrame, min_area: int) -> DataFrame:
    training = predictions.filter(f"NOT is_test AND surface_m2 >= {min_area}")
    areas = Distribution(
        training,
        _RAW_PLACE_COLUMNS,
        {"median_m2": "surface_m2"},
        levels=[_RAW_PLACE_COLUMNS, []],
    )
    medians = materialize(areas.medians())
    global_median = medians.filter("level > 0").select("median_m2").scalar()
    errors = Distribution(
        lookup_join(
            predictions.filter("is_test"),
            medians.filter("level = 0"),
            _RAW_PLACE_COLUMNS,
        ),
        [],
        {
            "model_error": F.expr("abs(predicted_m2 - surface_m2)"),
            "location_median_error": F.abs(
                F.coalesce("median_m2", global_median) - F.col("surface_m2")
            ),
        },
    )
    return errors.medians(test_rows=errors.rows())


def build_area_model(
    raw: DataFrame,
    output: str,
    settings: CleaningSettings = CleaningSettings(),
    sample_rows: int = log_linear.SAMPLE_ROWS,
) -> DataFrame:
    """Train and save the `model`, and publish its `predictions` for all raw rows.

    The `report` compares its median absolute error in square metres on held-out listings with a
    location-median baseline. `sample_rows` caps the training sample for the shared effects;
    location effects are fitted on all training rows for that location.
    """
    spark = raw.sparkSession
    has_label = F.expr(f"coalesce(surface_m2 >= {settings.min_area_m2}, false)")
    split = raw.withColumn("is_test", has_label & log_linear.is_held_out())
    training = _build_features(split.filter(has_label & ~F.col("is_test")), settings)
    log_linear.train(
        training, "surface_m2", _NUMERIC_FEATURES, f"{output}/model", sample_rows
    )
    scored = predict_areas(split, output, settings)
    predictions = Table(spark, f"{output}/predictions").replace(
        scored.select(
            "id", *_RAW_PLACE_COLUMNS, "surface_m2", "is_test", "predicted_m2"
        )
    )
    Table(spark, f"{output}/report").replace(
        _evaluate_predictions(predictions, settings.min_area_m2)
    )
    return predictions.drop(*_RAW_PLACE_COLUMNS)
