"""Running sums and maxima within groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bucket_expr(value_expr: str) -> str:
    """Return SQL mapping numbers to ordered buckets about 0.4% wide (at most 200,000 for 18 digits).

    Square roots are correctly rounded, so unlike logarithms they are reproducible across machines.
    """
    return f"floor(1024 * signum({value_expr}) * sqrt(sqrt(sqrt(abs(double({value_expr}))))))"


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    agg_func: str = "sum",
) -> DataFrame:
    """Add `<col>_before` and `<col>_total`: the `sum` or `max` over preceding and all group rows.

    A window over a whole group would run in one task. Instead, each group is range-bucketed on the
    numeric column `order_by[0]`, and the window runs per bucket. A carry row at the start of each
    bucket holds the aggregate of all lower buckets. Only a group's carry rows, whose count is
    bounded regardless of group size, are shuffled to a single task.

    Equal values of `order_by[0]` share a bucket, so pre-aggregate them. `<col>_before` is null for
    a group's first row.
    """
    bucketed = df.selectExpr(
        "*", f"{bucket_expr(order_by[0])} AS slice_no", "false AS is_carry"
    )
    bucket_keys = [*keys, "slice_no"]
    group_window = f"PARTITION BY {', '.join(keys)} ORDER BY slice_no"
    bucket_window = f"PARTITION BY {', '.join(bucket_keys)} ORDER BY is_carry DESC, {', '.join(order_by)}"
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    full_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

    carry_rows = (
        bucketed.groupBy(*bucket_keys)
        .agg(*(F.expr(f"{agg_func}({name}) AS {name}") for name in value_cols))
        .selectExpr(
            *bucket_keys,
            "true AS is_carry",
            *(
                f"{agg_func}({name}) OVER ({group_window} {full_frame}) AS {name}_all"
                for name in value_cols
            ),
            *(
                f"{agg_func}({name}) OVER ({group_window} {preceding_frame}) AS {name}"
                for name in value_cols
            ),
        )
    )
    return (
        bucketed.unionByName(carry_rows, allowMissingColumns=True)
        .selectExpr(
            *df.columns,
            "is_carry",
            *(
                f"{agg_func}({name}) OVER ({bucket_window} {preceding_frame}) AS {name}_before"
                for name in value_cols
            ),
            *(
                f"max({name}_all) OVER ({bucket_window} {preceding_frame}) AS {name}_total"
                for name in value_cols
            ),
        )
        .filter("NOT is_carry")
        .drop("is_carry")
    )
