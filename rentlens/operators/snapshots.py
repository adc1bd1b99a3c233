"""Union regional snapshots, summarize their scrape runs and map them to the raw listings schema."""

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rentlens import schemas
from rentlens.functions.text import parse_digits
from rentlens.settings import CAPITAL

# Raw column -> snapshot column. Text columns are copied as is; numeric columns are cast.
_TEXT_COLUMNS = {
    "link": "link",
    "address": "direccion",
    "title": "titulo",
    "currency": "moneda",
}
_NUMERIC_COLUMNS = {
    "id": "id",
    "price": "precio",
    "expenses": "expensas",
    "surface_m2": "superficie",
    "bedrooms": "dormitorios",
    "rooms": "ambientes",
}


def union_regions(*snapshots: DataFrame) -> DataFrame:
    """Union snapshots by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, snapshots)


def snapshot_counts(snapshots: DataFrame) -> DataFrame:
    """Count rows, distinct listings, priced rows and loads for each scrape run."""
    return snapshots.groupBy("region", "fecha_scrape").agg(
        F.count("*").alias("listings"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count("precio").alias("priced"),
        F.count_distinct("loaded_at").alias("loads"),
    )


def to_raw_listings(snapshots: DataFrame, *keep: str) -> DataFrame:
    """Map snapshot rows to the raw listings schema, followed by the `keep` columns.

    Numbers that fail to cast become null. A `barrio` without a `sub_barrio` is a neighborhood
    of the capital, since extraction omits the capital's name.
    """
    in_capital = "barrio IS NOT NULL AND sub_barrio IS NULL"
    columns = {
        **{target: F.col(source) for target, source in _TEXT_COLUMNS.items()},
        **{
            target: F.col(source).try_cast(schemas.RAW_LISTINGS[target].dataType)
            for target, source in _NUMERIC_COLUMNS.items()
        },
        "id": parse_digits("id"),
        "district": F.expr(f"if({in_capital}, '{CAPITAL}', barrio)"),
        "neighborhood": F.expr(f"if({in_capital}, barrio, sub_barrio)"),
    }
    return snapshots.withColumns(columns).selectExpr(*schemas.RAW_LISTINGS.names, *keep)


def to_raw_listings_with_metrics(
    snapshots: DataFrame, observation: Observation
) -> DataFrame:
    """`to_raw_listings` that, once computed, gives `counts` what `conversion_failures` needs."""
    non_null_flags = F.struct(
        *(
            F.isnotnull(source).alias(target)
            for target, source in _NUMERIC_COLUMNS.items()
        )
    )
    metric_exprs = [
        *(f"count_if(given.{name}) AS given_{name}" for name in _NUMERIC_COLUMNS),
        *(
            f"count_if(given.{name} AND {name} IS NULL) AS failed_{name}"
            for name in _NUMERIC_COLUMNS
        ),
    ]
    converted = to_raw_listings(snapshots.withColumn("given", non_null_flags), "given")
    return converted.observe(observation, *map(F.expr, metric_exprs)).drop("given")


def conversion_failures(observation: Observation) -> list[tuple[str, int, int]]:
    """Return (column name, non-null inputs, failed conversions) for each numeric raw column."""
    metrics = observation.get
    return [
        (name, metrics[f"given_{name}"], metrics[f"failed_{name}"])
        for name in _NUMERIC_COLUMNS
    ]
