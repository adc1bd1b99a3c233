"""A document quality classifier: a factorisation machine over words, structure and metadata.

The model is fitted on a bounded sample of labelled documents, with features computed on the
executors. It has a fixed size, and scoring is map-only, with no shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rentlens.llm import factorization, ragged
from rentlens.llm.batches import apply_arrow_kernel
from rentlens.llm.corpus import unique_column_name, to_utf8_bytes
from rentlens.llm.factorization import FactorizationMachine, SparseRows
from rentlens.llm.pretokens import character_classes
from rentlens.llm.quality_features import N_DENSE, describe


class QualityModel(NamedTuple):
    """A fitted factorisation machine and its feature preprocessing parameters."""

    metadata: Sequence[str]
    centres: np.ndarray
    spreads: np.ndarray
    machine: FactorizationMachine

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new single-row Parquet table."""
        arrays = {
            "centres": self.centres,
            "spreads": self.spreads,
            **self.machine._asdict(),
        }
        row = {name: [values.ravel()] for name, values in arrays.items()}
        row["metadata"] = pa.array([list(self.metadata)], pa.list_(pa.string()))
        spark.createDataFrame(pa.table(row)).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> QualityModel:
    """Load a model written by `QualityModel.save`."""
    row = spark.read.parquet(path).first()
    fm = FactorizationMachine(
        np.array(row.weights), np.reshape(row.factors, (len(row.weights), -1))
    )
    return QualityModel(row.metadata, np.array(row.centres), np.array(row.spreads), fm)


def _metadata_hashes(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each column. Numbers are bucketed by order of magnitude, and null is its own category."""

    def to_category(name: str) -> Column:
        is_numeric = isinstance(docs.schema[name].dataType, NumericType)
        return (
            F.rint(F.log1p(F.abs(F.col(name).cast("double"))))
            if is_numeric
            else F.col(name)
        )

    return F.array(
        *(F.xxhash64(F.lit(name), to_category(name)) for name in columns)
    ).cast("array<long>")


def _standardize_features(
    rows: SparseRows, means: np.ndarray, stddevs: np.ndarray
) -> SparseRows:
    """Standardise the dense features and apply tanh to limit the influence of outliers."""
    values = rows.values.copy()
    dense_pos = rows.offsets[:-1, None] + np.arange(1, N_DENSE)
    values[dense_pos] = np.tanh((values[dense_pos] - means) / (3 * stddevs))
    return rows._replace(values=values)


def _training_sample(
    examples: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample the labelled examples with the lowest id hashes. Only sampled texts are shuffled."""
    sampled_labels = (
        labels.dropna()
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(examples.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    min_row = F.min(F.struct("text", "tags")).alias("row")
    joined = (
        examples.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(min_row)
    )
    return joined.select("doc_id", "label", "row.*")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    metadata: Sequence[str] = (),
    max_training_rows: int = 10_000,
    n_hashed: int = 1 << 15,
    rank: int = 8,
    steps: int = 300,
) -> QualityModel:
    """Fit a model of the 0/1 `label_col` in `labels` on the text and `metadata` columns of `docs`.

    Uses at most `max_training_rows` labelled documents, sampled by id hash. This is the only
    limit: training runs full epochs over the sample, enough to reach `steps` updates.

    Null ids, null labels and labels without a document are ignored. Duplicate ids use the mean
    label and the lexicographically smallest text. With no training data, the model scores every
    document 0.5, and so rejects none.
    """
    class_table = character_classes()

    def extract_features(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
        *arrays, offsets = describe(texts, metadata_hashes, class_table, n_hashed)
        lists = [ragged.to_lists(values, offsets) for values in arrays]
        return pa.StructArray.from_arrays(lists, ["features", "values"])

    examples = docs.select(
        "doc_id", "text", _metadata_hashes(docs, metadata).alias("tags")
    )
    labels = labels.select("doc_id", F.col(label_col).cast("double").alias("label"))
    return_type = "struct<features: array<int>, values: array<float>>"
    sample = (
        _training_sample(examples, labels, max_training_rows)
        .withColumn(
            "row",
            apply_arrow_kernel(
                extract_features, return_type, to_utf8_bytes("text"), F.col("tags")
            ),
        )
        .select("doc_id", "label", "row.*")
        .toArrow()
        .sort_by("doc_id")
    )
    feature_ids, offsets = ragged.from_lists(sample["features"].combine_chunks())
    rows = SparseRows(
        feature_ids, ragged.from_lists(sample["values"].combine_chunks())[0], offsets
    )
    if not len(sample):
        zero_fm = FactorizationMachine(
            np.zeros(N_DENSE + n_hashed), np.zeros((N_DENSE + n_hashed, rank))
        )
        return QualityModel(
            metadata, np.zeros(N_DENSE - 1), np.ones(N_DENSE - 1), zero_fm
        )

    dense_features = rows.values[offsets[:-1, None] + np.arange(1, N_DENSE)].astype(
        np.float64
    )
    means = dense_features.mean(axis=0)
    stddevs = dense_features.std(axis=0) + 0.01
    rows = _standardize_features(rows, means, stddevs)
    targets = sample["label"].to_numpy()
    fm = factorization.fit(rows, targets, N_DENSE + n_hashed, rank, steps)
    return QualityModel(metadata, means, stddevs, fm)


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace `output_col` with each row's predicted probability of label 1.

    The score depends only on the full text and the model's metadata columns, so duplicate rows get
    the same score. Null text is treated as empty, and null metadata as its own category.
    """
    class_table, (_, means, stddevs, fm) = character_classes(), model

    def score_batch(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
        rows = describe(texts, metadata_hashes, class_table, len(fm.weights) - N_DENSE)
        return pa.array(fm.probabilities(_standardize_features(rows, means, stddevs)))

    metadata_hashes = _metadata_hashes(docs, model.metadata)
    return docs.withColumn(
        output_col,
        apply_arrow_kernel(
            score_batch, "double", to_utf8_bytes("text"), metadata_hashes
        ),
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score at least `threshold`, preserving the input schema."""
    score_col = unique_column_name(docs, "score")
    return (
        score_quality(docs, model, score_col)
        .filter(F.col(score_col) >= threshold)
        .drop(score_col)
    )
