"""Many-to-one lookup joins and salted joins that tolerate skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.sources.scratch import materialize

JoinKeys = Sequence[str] | Mapping[str, Column]


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: JoinKeys, how: str = "left"
) -> DataFrame:
    """Add the non-key columns of `lookup` to `rows` using a null-safe join.

    `on` names the lookup's key columns, or maps them to expressions over `rows`. There is no
    broadcast hint: Spark broadcasts the lookup if it is under the size threshold. Otherwise both
    sides are reshuffled on the null-safe keys, which lets adaptive query execution split skewed
    partitions. It could not do so if the join reused the partitioning of an aggregated lookup.
    """
    keys = on if isinstance(on, Mapping) else {name: F.col(name) for name in on}
    left_keys = {f"wanted_{name}": expr for name, expr in keys.items()}
    lookup_renames = {name: f"offered_{name}" for name in keys}
    condition = F.expr(
        " AND ".join(f"wanted_{name} <=> offered_{name}" for name in keys)
    )
    joined = rows.withColumns(left_keys).join(
        lookup.withColumnsRenamed(lookup_renames), condition, how
    )
    return joined.drop(*left_keys, *lookup_renames.values())


def materialized_lookup_join(
    rows: DataFrame, lookup: DataFrame, on: JoinKeys, how: str = "left"
) -> DataFrame:
    """Materialize `lookup` before `lookup_join`, so that Spark plans with its actual size.

    With only a size estimate, Spark would shuffle all of `rows` before finding the lookup is small.
    """
    return lookup_join(rows, materialize(lookup), on, how)


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = 1_000
) -> DataFrame:
    """Inner join with salting, for many-to-many keys where small inputs can fan out heavily.

    The left rows of a skewed key are salted into buckets of about `tile_rows` rows, and its right
    rows are replicated to every bucket. All matches are preserved; other keys are joined as usual.
    """
    num_buckets = F.ceil(F.count("*") / tile_rows).alias("tiles")
    skewed_keys = materialize(left.groupBy(*keys).agg(num_buckets).filter("tiles > 1"))

    def add_salt(rows: DataFrame, salt_expr: str) -> DataFrame:
        with_bucket_counts = lookup_join(rows, skewed_keys, keys).fillna(1, "tiles")
        return with_bucket_counts.withColumn("tile", F.expr(salt_expr)).drop("tiles")

    salted = add_salt(left, f"pmod(xxhash64({', '.join(left.columns)}), tiles)")
    replicated = add_salt(right, "explode(sequence(0, tiles - 1))")
    return salted.join(replicated, [*keys, "tile"]).drop("tile")
