"""Jobs that relearn CSS class selectors after the site's markup changes.

The output directory contains `cards`, with missing fields backfilled, and `tokens`, the evaluation
results for each class token. Later extractions load the adopted tokens through `learned_layout`.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rentlens.operators.pages import drop_failed_pages
from rentlens.operators.selectors import (
    fill_missing_fields,
    evaluate_candidate_tokens,
    extract_with_candidate_tokens,
)
from rentlens.settings import CardLayout
from rentlens.sources.scratch import materialize
from rentlens.sources.small import collect_at_most
from rentlens.sources.tables import Table


def selector_table(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read the `cards` or `tokens` table from the latest committed `relearn_selectors` run."""
    return spark.read.parquet(f"{Table(spark, output).folder()}/{name}")


def _collect_adopted_tokens(
    tokens: DataFrame, layout: CardLayout
) -> tuple[tuple[str, str], ...]:
    adopted_tokens = tokens.filter("adopted").select("field_name", "class_token")
    return tuple(
        sorted(
            map(
                tuple,
                collect_at_most(adopted_tokens, len(layout.field_tokens()), "tokens"),
            )
        )
    )


def learned_layout(
    spark: SparkSession, output: str, base_layout: CardLayout = CardLayout()
) -> CardLayout:
    """Return `base_layout` with the adopted tokens stored in `output` added as fallbacks."""
    adopted_tokens = _collect_adopted_tokens(
        selector_table(spark, output, "tokens"), base_layout
    )
    return replace(base_layout, fallbacks=base_layout.fallbacks + adopted_tokens)


def relearn_selectors(
    pages: DataFrame, output: str, base_layout: CardLayout = CardLayout()
) -> DataFrame:
    """Learn new tokens from all fetched pages, publish both tables atomically, and return `tokens`.

    HTML is parsed once and never shuffled. Values extracted by `base_layout` are never overwritten.
    """
    spark = pages.sparkSession
    html_pages = drop_failed_pages(pages).select("page_id", "run_ts", "html")
    candidates = materialize(extract_with_candidate_tokens(html_pages, base_layout))
    with Table(spark, output).transaction() as commit:
        evaluate_candidate_tokens(candidates, base_layout).write.parquet(
            f"{commit.path}/tokens"
        )
        tokens = spark.read.parquet(f"{commit.path}/tokens")
        fill_missing_fields(
            candidates, _collect_adopted_tokens(tokens, base_layout)
        ).write.parquet(f"{commit.path}/cards")
    return tokens
