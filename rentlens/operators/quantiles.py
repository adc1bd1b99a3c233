"""Exact medians and percentiles for groups of any size.

Spark's built-in `median` holds all distinct values of a group in one task's memory. Here the first
pass builds a histogram of narrow buckets to locate the bucket containing each target rank. The
second pass counts occurrences of each distinct value in those buckets only. Buckets with too many
distinct values for one task to rank are subdivided until they fit. Both passes aggregate before
the shuffle, and neither shuffles or sorts the input rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rentlens.operators.joins import lookup_join
from rentlens.operators.running import bucket_expr
from rentlens.sources.scratch import materialize

GroupingSets = Sequence[Sequence[str]]

_MAX_RANKED_VALUES = 10_000
_SUB_BUCKETS = 4096


def rollup_levels(keys: Sequence[str]) -> GroupingSets:
    """Return the grouping sets of a rollup, from all keys down to the grand total."""
    return [keys[:size] for size in range(len(keys), -1, -1)]


def _grouping_id(keys: Sequence[str], level: Sequence[str]) -> int:
    return sum(1 << bit for bit, key in enumerate(reversed(keys)) if key not in level)


def _bounding_ranks(percent: int) -> list[str]:
    """Return SQL expressions for the floor and ceiling of a percentile's position."""
    return [f"((ranks_total - 1) * {percent} + {offset}) DIV 100" for offset in (0, 99)]


def _contains_target_rank(percents: Sequence[int], margin: str) -> str:
    return " OR ".join(
        f"{lower} - {margin} < slice_end AND {upper} + {margin} >= slice_start"
        for lower, upper in map(_bounding_ranks, percents)
    )


def _find_target_buckets(
    values: DataFrame, keys: Sequence[str], levels: GroupingSets, rank_filter: str
) -> DataFrame:
    """Return the buckets that contain target ranks, once per group (`level`, `group_<key>`).

    Buckets stay keyed by all keys, so coarser levels add no work per input row. A coarse group's
    window then has one row per subgroup and bucket, so use levels with low-cardinality keys.
    """

    def build_group_struct(level: Sequence[str]) -> str:
        masked_keys = (
            f"if({key in level}, {key}, NULL) AS group_{key}" for key in keys
        )
        return f"struct({', '.join([f'{_grouping_id(keys, level)}L AS level', *masked_keys])})"

    partition_by = ", ".join(["measure", "level", *(f"group_{key}" for key in keys)])
    window_spec = f"PARTITION BY {partition_by} ORDER BY slice_no"
    over_prefix = f"OVER ({window_spec} RANGE BETWEEN UNBOUNDED PRECEDING AND"
    non_null_count = "sum(if(slice_no IS NULL, 0, copies))"
    return (
        values.groupBy(*keys, "measure", "slice_no")
        .agg(F.expr("sum(copies) AS copies"))
        .selectExpr("*", f"inline(array({', '.join(map(build_group_struct, levels))}))")
        .selectExpr(
            "* EXCEPT (copies)",
            f"sum(copies) {over_prefix} UNBOUNDED FOLLOWING) AS rows_total",
            f"{non_null_count} {over_prefix} UNBOUNDED FOLLOWING) AS ranks_total",
            f"coalesce({non_null_count} {over_prefix} 1 PRECEDING), 0) AS slice_start",
            f"{non_null_count} {over_prefix} CURRENT ROW) AS slice_end",
        )
        .filter(f"ranks_total = 0 OR {rank_filter}")
    )


def _refine_buckets(
    counts: DataFrame, group_keys: Sequence[str], rank_filter: str
) -> DataFrame:
    """Split buckets evenly, keeping those with target ranks, until each has few distinct values."""
    bucket_keys = [*group_keys, "measure", "slice_start"]
    stat_exprs = (
        "double(min(value)) AS low",
        "double(max(value)) AS high",
        "count(*) AS different",
    )
    needs_split = f"different > {_MAX_RANKED_VALUES} AND low < high"
    sub_bucket_id = F.expr(
        f"floor({_SUB_BUCKETS} * try_divide(value - low, high - low))"
    )
    end_rank = f"slice_start + sum(ranks) OVER (PARTITION BY {', '.join(bucket_keys)} ORDER BY part_no)"
    while True:
        counts = materialize(counts)
        bucket_stats = materialize(
            counts.groupBy(*bucket_keys).agg(*map(F.expr, stat_exprs))
        )
        if bucket_stats.filter(needs_split).isEmpty():
            return counts
        values = lookup_join(counts, bucket_stats, bucket_keys).withColumn(
            "part_no", sub_bucket_id
        )
        sub_buckets = (
            values.groupBy(*bucket_keys, "part_no", "ranks_total")
            .agg(F.sum("ranks").alias("ranks"))
            .selectExpr("*", f"{end_rank} AS slice_end", "slice_start AS whole_start")
            .withColumn("slice_start", F.expr("slice_end - ranks"))
            .filter(f"ranks_total = 0 OR {rank_filter}")
            .select(*group_keys, "measure", "whole_start", "part_no", "slice_start")
            .toDF(*bucket_keys, "part_no", "part_start")
        )
        candidates = lookup_join(
            values, materialize(sub_buckets), [*bucket_keys, "part_no"], "inner"
        )
        counts = candidates.withColumn("slice_start", F.col("part_start")).select(
            counts.columns
        )


class Distribution:
    """Per-group order statistics for a set of measures. The constructor runs the first pass.

        rents = Distribution(listings, ["state"], {"rent": "price"}, percents=[90])
        rents.agg(listings=rents.rows(), p90=rents.percentile("rent", 90))

    Measures are coerced to a common type: decimals stay exact unless any measure is a double.
    `weight` names a column of frequency weights. With `levels`, a list of grouping sets over
    `keys`, results also include a `level` column holding Spark's `grouping_id` of the keys.

    `ranked` contains the distinct values within `margin` ranks of `percents`. For each `value`,
    `ranks` is its frequency, `ranks_before` is the count of smaller values and `ranks_total` is the
    group's non-null count. Nulls are not ranked.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        measures: Mapping[str, Column | str],
        *,
        weight: str = "1",
        levels: GroupingSets | None = None,
        percents: Sequence[int] = (50,),
        margin: str = "0",
    ):
        self.measures = list(measures)
        self.percents = percents
        self._group = [*keys, "level"]
        self._hidden = [] if levels else ["level"]
        levels = levels or [keys]

        unpivoted = F.posexplode(F.array(*measures.values())).alias("measure", "value")
        values = rows.select(
            *keys, F.expr(f"{weight} AS copies"), unpivoted
        ).selectExpr("*", f"{bucket_expr('value')} AS slice_no")
        rank_filter = _contains_target_rank(percents, margin)
        observation = Observation()
        max_bucket_size = F.expr("coalesce(max(slice_end - slice_start), 0) AS size")
        buckets = materialize(
            _find_target_buckets(values, keys, levels, rank_filter).observe(
                observation, max_bucket_size
            )
        )
        value_keys = [
            "level",
            "measure",
            "value",
            "slice_start",
            "ranks_total",
            "rows_total",
        ]
        counts = (
            lookup_join(values, buckets, [*keys, "measure", "slice_no"], "inner")
            .groupBy(*(F.expr(f"group_{key} AS {key}") for key in keys), *value_keys)
            .agg(F.expr("sum(copies) AS ranks"))
        )
        if observation.get["size"] > _MAX_RANKED_VALUES:
            counts = _refine_buckets(counts, self._group, rank_filter)
        if not all(levels):
            grand_total = rows.sparkSession.sql(
                f"SELECT {_grouping_id(keys, ())}L AS level"
            )
            counts = counts.unionByName(grand_total, allowMissingColumns=True)
        bucket_window = f"PARTITION BY {', '.join(self._group)}, measure, slice_start ORDER BY value"
        self.ranked = counts.repartition(*self._group).selectExpr(
            "*",
            f"slice_start + sum(ranks) OVER ({bucket_window}) - ranks AS ranks_before",
        )

    def agg(self, **aggregates: Column) -> DataFrame:
        """Compute the named aggregates per group. A grand total has a row even for empty input."""
        aliased = (aggregate.alias(name) for name, aggregate in aggregates.items())
        return self.ranked.groupBy(*self._group).agg(*aliased).drop(*self._hidden)

    def medians(self, **extra_aggregates: Column) -> DataFrame:
        """Compute `extra_aggregates`, followed by each measure's median under the measure's name."""
        return self.agg(
            **extra_aggregates, **{name: self.median(name) for name in self.measures}
        )

    def rows(self) -> Column:
        """Return the row count, including rows with null values."""
        return F.expr("coalesce(max(rows_total), 0)")

    def count(self, measure: str) -> Column:
        """Return the number of non-null values."""
        return F.expr(self._count(measure))

    def at_rank(self, measure: str, rank: str) -> Column:
        """Return the value at a zero-based `rank` (SQL over `ranks_total`) within the margin."""
        return F.expr(self._at(measure, rank))

    def exact_median(self, measure: str) -> Column:
        """Return the mean of the two middle values, as a decimal if the measures are decimals."""
        lower, upper = self._neighbours(measure, 50)
        return F.expr(f"({lower} + {upper}) * 0.5")

    def median(self, measure: str) -> Column:
        """Return the median as a double, or null if there are no values."""
        return self.exact_median(measure).cast("double")

    def percentile(self, measure: str, percent: int) -> Column:
        """Return the linearly interpolated value at position `(n - 1) * percent / 100`."""
        lower, upper = self._neighbours(measure, percent)
        fraction = f"({self._count(measure)} - 1) * {percent} % 100 / 100"
        return F.expr(f"double({lower}) + double({upper} - {lower}) * ({fraction})")

    def _neighbours(self, measure: str, percent: int) -> list[str]:
        if percent not in self.percents:
            raise ValueError(
                f"{percent} is not among the ranked percents {self.percents}"
            )
        return [self._at(measure, rank) for rank in _bounding_ranks(percent)]

    def _count(self, measure: str) -> str:
        return f"max(if(measure = {self.measures.index(measure)}, ranks_total, 0))"

    def _at(self, measure: str, rank: str) -> str:
        condition = (
            f"measure = {self.measures.index(measure)} AND ranks_before <= {rank}"
        )
        return f"max(if({condition}, value, NULL))"
