"""Accounting for what cleaning does to the raw rows, and for what a refresh changes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens import schemas
from rentlens.functions.text import name_key
from rentlens.operators import cleaning, currency, impute, places
from rentlens.settings import CleaningSettings, RuleBook
from rentlens.sources.scratch import materialize

STEPS = (
    "normalize_text",
    "standardize_places",
    "missing_price",
    "relabel_currency",
    "price_outlier",
    "known_error",
    "small_area",
    "dedup_listings",
    "impute_by_location",
    "impute_by_area_bin",
    "convert_to_usd",
    "classify_places",
)
_STEP_NO = {name: number for number, name in enumerate(STEPS, 1)}
_LISTING = f"struct({', '.join(schemas.LISTING.names)})"


def _change(
    rows: DataFrame, name: str, step: Callable[..., DataFrame], *args
) -> DataFrame:
    """Apply a step, and set its bit in `changed_by` where it altered the listing."""
    mark = F.expr(f"changed_by | if(before <=> {_LISTING}, 0, {1 << _STEP_NO[name]})")
    after = step(rows.withColumn("before", F.expr(_LISTING)), *args)
    return after.withColumn("changed_by", mark).drop("before")


def _drop(rows: DataFrame, name: str, condition: Column) -> DataFrame:
    """Note a filter in `dropped_by` instead of applying it."""
    dropped_here = F.when(condition, _STEP_NO[name])
    return rows.withColumn("dropped_by", F.coalesce("dropped_by", dropped_here))


def trace_cleaning(
    raw: DataFrame, rules: RuleBook, settings: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Run the cleaning steps and give the fate of every raw row.

    `changed_by` has a bit for each step that altered the row. A dropped row has the step's number
    in `dropped_by` and its `raw` values.
    """
    start = {
        "raw": F.struct(*schemas.RAW_LISTINGS.names),
        "row_id": F.monotonically_increasing_id(),
        "changed_by": F.lit(0),
        "dropped_by": F.lit(None).cast("int"),
    }
    repaired = materialize(
        cleaning.conform_listings(raw.withColumns(start))
        .transform(_change, "normalize_text", cleaning.normalize_text)
        .transform(
            _change, "standardize_places", places.standardize_places, rules.places
        )
        .transform(_drop, "missing_price", cleaning.is_unpriced())
        .transform(_change, "relabel_currency", cleaning.relabel_currency, settings)
        .transform(_drop, "price_outlier", cleaning.is_price_outlier(settings))
        .transform(_change, "known_error", cleaning.null_known_errors, settings)
        .transform(_change, "small_area", cleaning.null_small_area, settings)
    )
    kept = materialize(
        cleaning.dedup_listings(repaired.filter("dropped_by IS NULL").drop("raw"))
    )
    dropped = _drop(
        repaired.join(kept, "row_id", "left_anti"), "dedup_listings", F.lit(True)
    )
    finished = (
        kept.transform(_change, "impute_by_location", impute.impute_by_location)
        .transform(_change, "impute_by_area_bin", impute.impute_by_area_bin)
        .transform(
            _change, "convert_to_usd", currency.convert_to_usd, settings.ars_per_usd
        )
        .transform(_change, "classify_places", places.classify_places, rules)
    )
    fates = dropped.unionByName(finished, allowMissingColumns=True)
    return fates.select("changed_by", "dropped_by", "raw")


def dropped_rows(trace: DataFrame) -> DataFrame:
    """The raw rows that cleaning drops, each with the step that drops it."""
    step_name = F.element_at(F.lit(list(STEPS)), F.col("dropped_by"))
    return trace.filter("raw IS NOT NULL").select(
        F.col("dropped_by").alias("step_no"), step_name.alias("step_name"), "raw.*"
    )


def step_counts(trace: DataFrame) -> DataFrame:
    """Per cleaning step, the rows that enter it, that it drops and that it changes."""
    steps = ", ".join(f"""struct(
            {number} AS step_no,
            '{name}' AS step_name,
            count_if(last_step >= {number}) AS rows_in,
            count_if(last_step = {number}) AS rows_dropped,
            count_if(last_step > {number} AND getbit(changed_by, {number}) = 1) AS rows_changed
        )""" for name, number in _STEP_NO.items())
    reached = trace.withColumn(
        "last_step", F.coalesce("dropped_by", F.lit(len(STEPS) + 1))
    )
    return reached.selectExpr(f"inline(array({steps}))")


def table_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two clean tables as multisets of whole rows, per state and city.

    A changed listing counts once as removed and once as added.
    """
    both = before.selectExpr("*", "1 AS old", "0 AS new").unionByName(
        after.selectExpr("*", "0 AS old", "1 AS new")
    )
    return (
        both.groupBy(*before.columns)
        .agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
        .groupBy("state", name_key("city").alias("city"))
        .agg(
            F.expr("sum(old) AS rows_before"),
            F.expr("sum(new) AS rows_after"),
            F.expr("sum(greatest(new - old, 0)) AS rows_added"),
            F.expr("sum(greatest(old - new, 0)) AS rows_removed"),
        )
    )
