"""Corpus pipeline: quality filtering, three deduplication passes and sequence packing.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the data directory and `docs`
is the previous stage's output. All stages but the last preserve their input columns, including
extra ones, and update `n_chars` for edited texts. Empty input produces empty output.

`run` returns the packed chunks. When run as a script, the pipeline checkpoints each stage to an
output directory and resumes from there after an interruption.
"""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm import queries
from rentlens.llm.corpus import unique_column_name
from rentlens.llm.line_dedup import remove_copied_lines
from rentlens.llm.quality import drop_low_quality
from rentlens.llm.simhash import drop_near_duplicates
from rentlens.llm.stages import run_stages
from rentlens.llm.suffix_dedup import remove_repeats
from rentlens.session import get_or_create_session
from rentlens.sources.scratch import materialize


def _apply_text_edit(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that removes text, and recompute `n_chars` for the modified documents."""
    original_bytes_col = unique_column_name(docs, "bytes_before")
    edited_df = transform(docs.withColumn(original_bytes_col, F.octet_length("text")))
    n_chars = F.when(
        F.octet_length("text") != F.col(original_bytes_col), F.length("text")
    )
    return edited_df.withColumn("n_chars", F.coalesce(n_chars, "n_chars")).drop(
        original_bytes_col
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the `labels` table in `sf_dir`.

    Null text is scored as empty text, and identical rows get the same prediction. If there are no
    labels, all rows are kept.
    """
    labels_df = queries.read(spark, sf_dir, "labels")
    return drop_low_quality(docs, queries.train_quality_model(docs, labels_df))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks that also occur in a document with a lower id, and drop emptied documents.

    Rows with null or empty text or a null id are unchanged. Rows that share an id are not
    deduplicated against each other.
    """
    return _apply_text_edit(docs, remove_copied_lines)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each cluster connected by a SimHash Hamming distance of at most 3.

    Null texts and texts with no words form one cluster, as do duplicate rows. Null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def dedup_substrings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all copies of repeated passages of about 50 words, and drop emptied documents.

    Null, empty and shorter texts are unchanged. Ids are ignored, so every copy of a duplicate row
    is dropped.
    """
    return _apply_text_edit(docs, lambda df: remove_repeats(df, queries.PASSAGE_BYTES))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per document chunk.

    Long texts are split, and null or empty texts get a row with no sequence. Duplicate rows are all
    packed, separately from each other. A null source never conflicts. Extra columns are dropped.
    """
    return queries.pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("suffix_array_dedup", dedup_substrings),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output."""
    docs = queries.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run pending stages, write them to the output directory and show each stage's row count."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "source", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder that gets a table per stage")
    args = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rentlens").setLevel(logging.INFO)
    run_stages(
        get_or_create_session("corpus_pipeline"), STAGES, args.source, args.output
    ).show()


if __name__ == "__main__":
    main()
