"""Collocation mining over n-gram counts sorted in prefix and suffix order.

The layout follows external-memory language-model estimation (Heafield et al., "Scalable Modified
Kneser-Ney Language Model Estimation", 2013). In prefix order, a phrase sorts after its prefixes
and before its extensions, so a streaming merge with one cursor per n-gram length finds their
counts without lookups. Suffix order, which sorts by reversed words, does the same for suffixes.

Counts are range-partitioned evenly, so a large language or a frequent first word is spread across
many tasks instead of causing skew. The merge keeps one row of state per n-gram length.
"""

from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.llm.phrase_counts import count_phrases
from rentlens.session import configured
from rentlens.sources.scratch import materialize

_KEY_COLUMNS = ("group", "words")
_ROWS_PER_BATCH = 10_000
_MERGED_SCHEMA = pa.schema(
    {
        "group": pa.string(),
        "phrase": pa.string(),
        "count": pa.int64(),
        "parts": pa.list_(pa.int64()),
        "extension": pa.int64(),
    }
)


def merge_sorted_counts(sorted_rows: Iterable[dict]) -> Iterator[dict]:
    """Add prefix counts (`parts`) and the highest extension count (`extension`) to sorted rows.

    Each row has a `length` and a `count`, and must follow all its prefixes, starting at length 0.
    `cursors[k]` holds the current row of length k. A row is emitted when its cursor advances.
    """
    cursors = []
    for row in sorted_rows:
        while len(cursors) > row["length"]:
            yield cursors.pop()
        if cursors:
            cursors[-1]["extension"] = max(cursors[-1]["extension"], row["count"])
        cursors.append(
            {**row, "parts": [cursor["count"] for cursor in cursors], "extension": 0}
        )
    yield from cursors


def _sort_merge_counts(counts: DataFrame, words: Column) -> DataFrame:
    """Range-partition and sort by group and `words`, then apply `merge_sorted_counts`.

    The prefixes of a partition's first phrase belong to earlier partitions, so they are replicated
    into it. A replicated row is emitted once per partition, with its highest local extension count.
    """

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = merge_sorted_counts(
            row for batch in batches for row in batch.to_pylist()
        )
        while rows := list(islice(merged, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, _MERGED_SCHEMA)

    n_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = counts.withColumn("words", words).repartitionByRange(
        n_partitions, *_KEY_COLUMNS
    )
    ngrams = materialize(partitioned.withColumn("range_no", F.spark_partition_id()))
    prefixes_expr = (
        "transform(head.words, (word, length) -> slice(head.words, 1, length))"
    )
    boundary_prefixes = (
        ngrams.groupBy("range_no")
        .agg(F.min(F.struct(*_KEY_COLUMNS)).alias("head"))
        .selectExpr("range_no", "head.group", f"explode({prefixes_expr}) AS words")
        .join(ngrams.drop("range_no").hint("merge"), list(_KEY_COLUMNS))
    )
    schema = "group string, phrase string, count bigint, parts array<bigint>, extension bigint"
    return (
        ngrams.unionByName(boundary_prefixes)
        .repartitionById(n_partitions, "range_no")
        .sortWithinPartitions(*_KEY_COLUMNS)
        .select("group", "phrase", "count", F.size("words").alias("length"))
        .mapInArrow(merge_partition, schema)
    )


def with_neighbour_counts(counts: DataFrame) -> DataFrame:
    """Add `left`, `right` and `extension` to the result of `count_phrases`.

    `left[k]` and `right[k]` are the counts of a phrase's k-word prefix and suffix, for each k below
    its length. `extension` is the highest count of any one-word extension at either end, or 0.
    """
    words = F.array_remove(F.split("phrase", " "), "")
    by_prefix = _sort_merge_counts(counts, words).withColumnRenamed("parts", "left")
    by_suffix = _sort_merge_counts(counts, F.reverse(words)).withColumnRenamed(
        "parts", "right"
    )
    return (
        materialize(by_prefix.unionByName(by_suffix, allowMissingColumns=True))
        .repartitionByRange("group", "phrase")
        .groupBy("group", "phrase")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("count", "left", "right", "extension")
            )
        )
    )


def score_phrases(counts: DataFrame, nested_percent: int = 80) -> DataFrame:
    """Score each multi-word phrase from `count_phrases` by its lowest-scoring split.

    A split's `score` is the Dice coefficient of its two sides in integer millionths, rounded down
    and exact at any count. Ties go to the first split. `cut` is the number of words before it,
    `left_count` and `right_count` are the counts of its sides, and `group_words` is the group's
    total word count. A phrase is dropped if a single longer phrase accounts for at least
    `nested_percent` percent of its occurrences.
    """
    right_count = "`right`[size(`left`) - k]"
    splits_expr = f"""transform(sequence(1, size(`left`) - 1), k -> struct(
        2000000 * wide_count DIV (CAST(`left`[k] AS decimal(20, 0)) + {right_count}) AS score,
        k AS cut,
        `left`[k] AS left_count,
        {right_count} AS right_count
    ))"""
    return (
        with_neighbour_counts(counts)
        .filter("size(`left`) >= 2")
        .withColumn("wide_count", F.col("count").cast("decimal(20, 0)"))
        .filter(
            f"100 * CAST(extension AS decimal(20, 0)) < {nested_percent} * wide_count"
        )
        .withColumn("weakest", F.array_min(F.expr(splits_expr)))
        .selectExpr("group", "phrase", "count", "weakest.*", "`left`[0] AS group_words")
    )


def mine_collocations(
    docs: DataFrame,
    group: Column,
    top_k: int = 2000,
    max_words: int = 4,
    min_count: int = 30,
    nested_percent: int = 80,
) -> DataFrame:
    """Return the `top_k` phrases per group according to `score_phrases`, with a 1-based `rank`.

    Ties are broken by higher count, then byte order. Null and empty texts contribute no words,
    long texts are not truncated, and duplicate rows are each counted. A null group becomes the
    empty string. Other columns are ignored. The result is empty if no phrase is frequent enough.
    """
    scored = score_phrases(
        count_phrases(docs, group, max_words, min_count), nested_percent
    )
    window = Window.partitionBy("group").orderBy(
        F.desc("score"), F.desc("count"), "phrase"
    )
    ranked = scored.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= top_k
    )
    # For limits up to this threshold, each task selects its local top-k before the shuffle.
    with configured(
        docs.sparkSession, {"spark.sql.optimizer.windowGroupLimitThreshold": top_k}
    ):
        return materialize(ranked)
