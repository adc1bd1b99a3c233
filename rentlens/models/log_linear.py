"""A log-linear model for positive targets, fitted with robust ridge regression.

Examples have a `tokens` column of categorical features and words, numeric columns and a `place`.
Tokens and numeric features are encoded with feature hashing, so no vocabulary is needed. Numeric
features are piecewise linear with a knot at each integer, so they need no range checks: placeholder
values get their own knots. These shared effects are fitted on a bounded sample. Per-place effects
are then estimated from the residuals of all examples and stored as a table with one row per place.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions.literals import typed_literal
from rentlens.functions.text import plain_text, distinct_words
from rentlens.operators.joins import lookup_join
from rentlens.operators.quantiles import Distribution
from rentlens.sources.scratch import materialize
from rentlens.sources.small import create_small_dataframe
from rentlens.sources.tables import Table

SAMPLE_ROWS = 100_000
_HASH_SLOTS = 1 << 16
# L2 regularization strength, as an equivalent number of examples. The intercept and linear terms
# are scaled by _WEAK_PRIOR, which makes their penalty negligible.
_PRIOR_ROWS = 3
_WEAK_PRIOR = 100.0
# An example whose absolute log residual reaches this threshold is treated as an outlier.
_OUTLIER_LOG_RESIDUAL = math.log(3)
_MAX_LOG_VALUE = 40.0


def is_held_out() -> Column:
    """Return whether a row is in the 20% test split that is held out from training."""
    return F.expr("coalesce(id % 5 = 0, false)")


def tokens(title: str, **categoricals: Column | str) -> Column:
    """Return the title's words and counts (`2 dor`), plus a `#name=value` token per categorical.

    A null value still produces a token, `#name`.
    """
    words = F.coalesce(
        distinct_words(plain_text(title), "[0-9]+ ?[a-z]{3}|[a-z]{3,}"), F.array()
    )
    encoded = (
        F.concat_ws("=", F.lit(f"#{name}"), value)
        for name, value in categoricals.items()
    )
    return F.concat(words, F.array(*encoded))


def _build_sparse_features(numeric_cols: Sequence[str]) -> Column:
    """Encode an example as a sparse vector: an array of (`slot`, `value`) structs."""

    def term(value: Column, *key_parts: Column) -> Column:
        slot = F.pmod(F.hash(*key_parts), F.lit(_HASH_SLOTS))
        return F.struct(slot.alias("slot"), F.zeroifnull(value).alias("value"))

    terms = [term(F.lit(_WEAK_PRIOR), F.lit("#base"))]
    for name in numeric_cols:
        value, knot, key = F.col(name), F.floor(name), F.lit(f"#{name}")
        terms.append(term(value * _WEAK_PRIOR, key))
        terms += [term(knot + 1 - value, key, knot), term(value - knot, key, knot + 1)]
    return F.concat(
        F.array(*terms), F.transform("tokens", lambda token: term(F.lit(1.0), token))
    )


class _TrainingSample:
    """Training examples as a sparse matrix whose row order is independent of Spark partitioning."""

    def __init__(self, examples: pa.Table):
        examples = examples.sort_by("lot")
        terms = examples["terms"].combine_chunks()
        self.rows = terms.value_parent_indices().to_numpy()
        self.slots, self.values = (
            field.to_numpy() for field in terms.flatten().flatten()
        )
        self.labels = examples["label"].to_numpy()
        self.copies = examples["count"].to_numpy()

    def _estimates(self, effects: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, effects[self.slots] * self.values)

    def _by_slot(self, row_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.slots, row_values[self.rows] * self.values, _HASH_SLOTS)

    def _improve(
        self, effects: np.ndarray, weights: np.ndarray, max_iter: int = 20
    ) -> np.ndarray:
        """Refine the weighted ridge fit with Jacobi-preconditioned conjugate gradient steps."""
        diag = (
            np.bincount(self.slots, weights[self.rows] * self.values**2, _HASH_SLOTS)
            + _PRIOR_ROWS
        )
        residuals = self.labels - self._estimates(effects)
        neg_grad = self._by_slot(weights * residuals) - _PRIOR_ROWS * effects
        direction = np.zeros(_HASH_SLOTS)
        prev_sq_norm = 1.0
        for _ in range(max_iter):
            if (sq_norm := (neg_grad**2 / diag).sum()) < 1e-12:
                break
            direction = neg_grad / diag + direction * sq_norm / prev_sq_norm
            prev_sq_norm = sq_norm
            hess_vec = (
                self._by_slot(weights * self._estimates(direction))
                + _PRIOR_ROWS * direction
            )
            step_size = sq_norm / (direction * hess_vec).sum()
            effects = effects + step_size * direction
            neg_grad = neg_grad - step_size * hess_vec
        return effects

    def fit(self) -> np.ndarray:
        """Fit one coefficient per hash slot by iteratively reweighted least squares.

        Huber loss gives a robust initial fit, and Tukey's biweight then suppresses outliers.
        """
        effects = np.zeros(_HASH_SLOTS)
        if not len(self.labels):
            return effects
        abs_residuals = np.abs(self.labels - np.median(self.labels))
        for use_tukey in [False] * 5 + [True] * 3:
            huber = 0.1 / np.maximum(abs_residuals, 0.1)
            tukey = (
                np.maximum(1 - (abs_residuals / _OUTLIER_LOG_RESIDUAL) ** 2, 0.01) ** 2
            )
            effects = self._improve(
                effects, self.copies * (tukey if use_tukey else huber)
            )
            abs_residuals = np.abs(self.labels - self._estimates(effects))
        return effects


def _sum_shared_effects(terms: Column, effects: list[float]) -> Column:
    coefs = typed_literal(effects, "array<double>")
    return F.aggregate(
        terms, F.lit(0.0), lambda acc, t: acc + F.get(coefs, t.slot) * t.value
    )


def train(
    examples: DataFrame,
    target_col: str,
    numeric_cols: Sequence[str],
    path: str,
    sample_rows: int = SAMPLE_ROWS,
) -> None:
    """Train on the examples where `target_col` is positive, and save the model to `path`.

    Shared effects are fitted on at most `sample_rows` distinct examples, sampled by hash. Null
    numeric features are treated as 0, so scale them such that 0 is a typical value.
    """
    cols = ["tokens", *numeric_cols, "label"]
    terms = _build_sparse_features(numeric_cols).alias("terms")
    labelled = examples.filter(f"{target_col} > 0").withColumn(
        "label", F.ln(target_col)
    )
    train_df = materialize(labelled.select("place", *cols))
    # Fill nulls first: the hash skips them, so it could not distinguish which column is null.
    sample = (
        train_df.fillna(0, list(numeric_cols))
        .withColumn("lot", F.shiftrightunsigned(F.xxhash64(*cols), 1))
        .filter(F.col("lot") <= 2.0**63 * sample_rows / max(train_df.count(), 1))
        .groupBy("lot", *cols)
        .count()
        .orderBy("lot")
        .limit(sample_rows)
    )
    effects = (
        _TrainingSample(sample.select("lot", terms, "label", "count").toArrow())
        .fit()
        .tolist()
    )

    residual = (F.col("label") - _sum_shared_effects(terms, effects)).alias("miss")
    residuals = Distribution(
        materialize(train_df.select("place", residual)), ["place"], {"miss": "miss"}
    )
    shrinkage = residuals.rows() / (residuals.rows() + 1)
    # The median of fewer than three examples is not robust to an outlier.
    place_effect = F.when(residuals.rows() >= 3, shrinkage * residuals.median("miss"))
    with Table(train_df.sparkSession, path).transaction() as commit:
        shared = create_small_dataframe(
            train_df.sparkSession, [(effects,)], "effects array<double>"
        )
        shared.write.parquet(f"{commit.path}/shared")
        residuals.agg(place_effect=place_effect).write.parquet(f"{commit.path}/places")


def predict(
    examples: DataFrame,
    numeric_cols: Sequence[str],
    path: str,
    output_col: str,
    min_value: float,
) -> DataFrame:
    """Add `output_col` with the predictions of the model at `path`.

    Predictions are finite, rounded to two decimals and no lower than `min_value`.
    """
    spark = examples.sparkSession
    model_dir = Table(spark, path).folder()
    effects = spark.read.parquet(f"{model_dir}/shared").first().effects
    log_pred = _sum_shared_effects(
        _build_sparse_features(numeric_cols), effects
    ) + F.zeroifnull("place_effect")
    prediction = F.round(F.exp(F.least(log_pred, F.lit(_MAX_LOG_VALUE))), 2)
    return (
        lookup_join(examples, spark.read.parquet(f"{model_dir}/places"), ["place"])
        .withColumn(output_col, F.greatest(prediction, F.lit(min_value)))
        .drop("tokens", "place", "place_effect", *numeric_cols)
    )
