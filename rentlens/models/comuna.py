"""Predict the comuna of a listing in the capital from its street, street block and title words.

The model is a naive Bayes classifier over the features that are predictive of a comuna. Its size
grows with the number of streets, so it is stored as a table, trained with aggregations and applied
with a join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions.geography import plain_address, street_block
from rentlens.functions.text import digest, first_match, plain_text, distinct_words
from rentlens.models.log_linear import is_held_out
from rentlens.operators.joins import lookup_join
from rentlens.settings import CAPITAL
from rentlens.sources.scratch import materialize
from rentlens.sources.tables import Table

_BIAS_FEATURE = "#any"
# A feature is predictive of a comuna if P(comuna | feature) is at least _MIN_SHARE and exceeds the
# comuna's prior by more than _MIN_LIFT.
_MIN_SHARE, _MIN_LIFT = 0.25, 0.1
# Smoothing pseudo-counts: a title word needs more support than an address feature.
_ADDRESS_DOUBT, _WORD_DOUBT = 0.2, 10


def _extract_features() -> Column:
    address = plain_address("address")
    street = F.concat(F.lit("#street "), F.trim(first_match(address, r"\A[^0-9]+")))
    block = F.concat(F.lit("#block "), street_block(address))
    words = F.coalesce(distinct_words(plain_text("title"), r"\p{L}{3,}"), F.array())
    return F.concat(
        F.array_compact(F.array(F.lit(_BIAS_FEATURE), street, block)), words
    )


def train_comuna_classifier(labelled: DataFrame) -> DataFrame:
    """Return the model table: the `evidence` and class `prior` per feature (`clue`) and `comuna`.

    Both are log values scaled by 1000 and stored as integers, so sums are exact in any order.
    """
    counts = materialize(
        labelled.select("comuna", F.explode(_extract_features()).alias("clue"))
        .groupBy("clue", "comuna")
        .agg(F.count("*").alias("listings"))
    )
    totals = counts.groupBy("clue").agg(F.sum("listings").alias("total"))
    shares = lookup_join(counts, totals, ["clue"]).withColumn(
        "share", F.expr("listings / total")
    )
    class_counts = counts.filter(F.col("clue") == _BIAS_FEATURE)
    total = class_counts.agg(F.sum("listings")).scalar()
    priors = class_counts.select("comuna", (F.col("listings") / total).alias("prior"))
    smoothing = f"if(clue LIKE '#%', {_ADDRESS_DOUBT}, {_WORD_DOUBT})"
    evidence = (
        f"bigint(1000 * share * ln(1 + listings / ({smoothing} * prior))) AS evidence"
    )
    feature_weights = (
        lookup_join(shares, priors, ["comuna"])
        .filter(f"share >= {_MIN_SHARE} AND share > prior + {_MIN_LIFT}")
        .selectExpr("clue", "comuna", evidence, "prior")
    )
    majority_class = priors.orderBy(F.desc("prior"), "comuna").limit(1)
    fallback = majority_class.selectExpr(f"'{_BIAS_FEATURE}'", "comuna", "0L", "prior")
    return feature_weights.union(fallback).withColumn(
        "prior", F.expr("bigint(1000 * ln(prior))")
    )


def predict_comunas(listings: DataFrame, output: str) -> DataFrame:
    """Add `predicted_comuna` using the model saved under `output`."""
    model = Table(listings.sparkSession, f"{output}/model").read()
    text_hash = digest("address", "title")
    predictions = (
        listings.select("address", "title")
        .distinct()
        .select(
            text_hash.alias("wording"), F.explode(_extract_features()).alias("clue")
        )
        .transform(lookup_join, model, ["clue"], "inner")
        .groupBy("wording", "comuna")
        .agg(F.expr("max(prior) + sum(evidence) AS score"))
        .groupBy("wording")
        .agg(F.expr("max_by(comuna, struct(score, comuna)) AS predicted_comuna"))
    )
    return lookup_join(listings, predictions, {"wording": text_hash})


def build_comuna_model(listings: DataFrame, output: str) -> DataFrame:
    """Train and save the `model`, and write its `predictions` for listings in the capital.

    The `report` table holds the accuracy per comuna on the held-out test set.
    """
    spark = listings.sparkSession
    capital_df = listings.filter(F.col("state") == CAPITAL).withColumn(
        "is_test", F.isnotnull("comuna") & is_held_out()
    )
    model = train_comuna_classifier(
        capital_df.filter("comuna IS NOT NULL AND NOT is_test")
    )
    Table(spark, f"{output}/model").replace(model)
    predictions = Table(spark, f"{output}/predictions").replace(
        predict_comunas(capital_df, output).select(
            "id", "comuna", "is_test", "predicted_comuna"
        )
    )
    accuracy = F.expr("count_if(predicted_comuna = comuna) / count(*) AS accuracy")
    test_by_comuna = predictions.filter("is_test").groupBy("comuna")
    report = test_by_comuna.agg(F.count("*").alias("test_rows"), accuracy)
    Table(spark, f"{output}/report").replace(report)
    return predictions
