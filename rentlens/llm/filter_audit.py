"""Filter overlap audit: what each document filter would remove under every filter ordering.

A document's outcome in every ordering is determined by its mask, the set of filters it fails. Each
mask maps to one packed integer with a 64-bit counter per outcome, ordering and step, so adding the
integers adds all counters at once. A counter cannot exceed the number of documents, so it never
carries into the next one, and each group's sum can be unpacked into individual counts.

Texts are read once and never shuffled. Rows are pre-aggregated by mask, so a group of any size
reduces to at most one row per mask.
"""

from collections.abc import Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.operators.joins import materialized_lookup_join
from rentlens.sources.scratch import materialize

OUTCOMES = ("kept", "removed", "redundant", "unique_fails")
FILTERS = ("short", "repetitive", "shouting", "symbols", "copy")
_FIELD_DTYPE = np.dtype("<u8")
# Seven filters would have 35,280 steps, and their packed counters would take 145 MB.
_MAX_FILTERS = 6


class PackedStepCounters:
    """Packed outcome counters for every filter mask. Bit i of a mask is set if filter i fails."""

    def __init__(self, n_filters: int):
        self.orders = np.array(list(permutations(range(n_filters))))
        self.of_mask = [self._pack(mask) for mask in range(1 << n_filters)]

    def _pack(self, mask: int) -> int:
        fails = (mask >> self.orders & 1).astype(bool)
        cum_fails = fails.cumsum(axis=1)
        unique_fails = fails & (mask.bit_count() == 1)
        outcomes = [
            cum_fails == 0,
            fails & (cum_fails == 1),
            fails & (cum_fails > 1),
            unique_fails,
        ]
        return int.from_bytes(np.array(outcomes, _FIELD_DTYPE).tobytes(), "little")

    def total(
        self, masks: Sequence[int], counts: Sequence[int]
    ) -> dict[str, np.ndarray]:
        """Return outcome totals per ordering and step, given the document count of each mask."""
        if sum(counts) > np.iinfo(_FIELD_DTYPE).max:
            raise OverflowError("too many documents for the fields")
        packed = sum(
            self.of_mask[mask] * count
            for mask, count in zip(masks, counts, strict=True)
        )
        data = packed.to_bytes(
            len(OUTCOMES) * self.orders.size * _FIELD_DTYPE.itemsize, "little"
        )
        return dict(
            zip(OUTCOMES, np.frombuffer(data, _FIELD_DTYPE).reshape(len(OUTCOMES), -1))
        )


def audit_filters(
    df: DataFrame,
    failures: Mapping[str, Column],
    part: Column,
    losses: Mapping[str, Column] | None = None,
    separator: str = ">",
) -> DataFrame:
    """Return the `filter` and outcome counts for each `part`, `filter_order` and 1-based `step`.

    `failures` maps up to six filter names to the conditions that remove a row. `filter_order` is
    those names joined by `separator`. Each step counts its `kept` and `removed` rows, `redundant`
    rows that fail its filter but were already removed, and `unique_fails` that fail no other
    filter. `shapley` sums the filter's removals over all orderings, which equals its Shapley value
    times the number of orderings. Each entry in `losses` adds a column counting the removed rows
    that match its condition.

    Null conditions are treated as false, and a null `part` forms its own group. Duplicate rows are
    all counted, other columns are ignored, and empty input returns no rows.
    """
    if not 1 <= len(failures) <= _MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {_MAX_FILTERS} filters")
    losses = losses or {}
    counters = PackedStepCounters(len(failures))
    names = list(failures)
    loss_names = list(losses)
    filter_ids = counters.orders.ravel()
    labels = {
        "filter_order": [
            separator.join(order) for order in permutations(names) for _ in order
        ],
        "step": np.arange(len(filter_ids), dtype=np.int32) % len(names) + 1,
        "filter": [names[i] for i in filter_ids],
    }

    def compute_step_counts(mask_counts: pa.Table) -> pa.Table:
        masks = mask_counts["mask"].to_pylist()
        counts = counters.total(masks, mask_counts["count"].to_pylist())
        for i, name in enumerate(loss_names):
            counts[name] = counters.total(masks, mask_counts[f"count_{i}"].to_pylist())[
                "removed"
            ]
        shapley = [
            sum(counts["removed"][filter_ids == n].tolist()) for n in range(len(names))
        ]
        counts["shapley"] = [shapley[i] for i in filter_ids]
        metrics = {
            name: pa.array(values, pa.int64()) for name, values in counts.items()
        }
        return pa.table(
            {
                "part": pa.repeat(mask_counts["part"][0], len(filter_ids)),
                **labels,
                **metrics,
            }
        )

    mask = sum(
        F.when(fails, 1 << bit).otherwise(0)
        for bit, fails in enumerate(failures.values())
    )
    loss_counts = (
        F.count_if(cond).alias(f"count_{n}") for n, cond in enumerate(losses.values())
    )
    metric_fields = ", ".join(
        f"`{name}` bigint" for name in (*OUTCOMES, *loss_names, "shapley")
    )
    schema = (
        f"part string, filter_order string, step int, filter string, {metric_fields}"
    )
    return (
        df.groupBy(part.cast("string").alias("part"), mask.alias("mask"))
        .agg(F.count("*").alias("count"), *loss_counts)
        .groupBy("part")
        .applyInArrow(compute_step_counts, schema)
    )


def flag_documents(
    docs: DataFrame,
    keep: Sequence[str] = (),
    min_words: int = 200,
    min_distinct_percent: int = 50,
    max_uppercase_percent: int = 3,
    symbol_pattern: str = "[#$%&*|]",
) -> DataFrame:
    """Return each row's `doc_id`, `keep` columns and a failure flag for each of the `FILTERS`.

    `short` and `repetitive` check the word count and distinct word ratio, splitting on ASCII
    whitespace. `shouting` checks the percentage of characters in A-Z. `symbols` is set if the
    pattern matches anywhere, and `copy` if a row with a smaller id has the same SHA-256.

    Null text is treated as empty, and long texts are not truncated. Rows with the same id are not
    duplicates of each other, and rows with a null id are excluded from duplicate detection.
    """
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    texts = docs.select(
        F.struct("doc_id", *keep).alias("row"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    flagged = materialize(
        texts.withColumn("words", words).select(
            "row",
            F.expr(f"size(words) < {min_words} AS short"),
            F.expr(
                f"100L * size(array_distinct(words)) < {min_distinct_percent}L * size(words)"
            ).alias("repetitive"),
            F.expr(
                f"100L * regexp_count(text, '[A-Z]') > {max_uppercase_percent}L * length(text)"
            ).alias("shouting"),
            F.col("text").rlike(symbol_pattern).alias("symbols"),
            F.unhex(F.sha2("text", 256)).alias("digest"),
        )
    )
    duplicate_digests = (
        flagged.groupBy("digest")
        .agg(
            F.min("row.doc_id").alias("first_id"), F.max("row.doc_id").alias("last_id")
        )
        .filter("first_id < last_id")
    )
    return (
        materialized_lookup_join(flagged, duplicate_digests.drop("last_id"), ["digest"])
        .withColumn("copy", F.expr("coalesce(first_id < row.doc_id, false)"))
        .select("row.*", *FILTERS)
    )
