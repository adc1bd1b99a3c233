"""Assign stored search pages to crawl runs and validate them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions.literals import typed_literal
from rentlens.operators.joins import materialized_lookup_join
from rentlens.settings import CrawlSettings, Region
from rentlens.sources.scratch import materialize

RUN = ("region", "run_ts")
PAGE = (*RUN, "page_no")

# URL path of a rental search sorted newest first. Capture groups: region slug, page number.
_SEARCH_URL_PATTERN = (
    r"/departamento-alquiler-localidad-([^/]*)-orden-masnuevos-pagina-([0-9]{1,9})\z"
)


def tag_pages(pages: DataFrame, regions: Sequence[Region]) -> DataFrame:
    """Add `region` and `page_no` parsed from the URL; both are null for unrecognized URLs."""
    region_by_slug = typed_literal(
        {region.slug: region.region for region in regions}, "map<string, string>"
    )
    slug, page_no = (
        F.regexp_extract("url", _SEARCH_URL_PATTERN, group) for group in (1, 2)
    )
    tagged = pages.withColumn(
        "region", F.when(page_no != "", F.try_element_at(region_by_slug, slug))
    )
    return tagged.withColumn(
        "page_no", F.when(F.isnotnull("region"), page_no.cast("int"))
    )


def crawled_pages(
    pages: DataFrame,
    regions: Sequence[Region],
    max_pages: int = CrawlSettings.max_pages,
) -> DataFrame:
    """Return the tagged pages that have a recognized search URL and a page number in range."""
    return tag_pages(pages, regions).filter(F.col("page_no").between(1, max_pages))


def was_fetched() -> Column:
    """Return a predicate that is true if the request succeeded and the response has a body."""
    return F.expr("status IS NOT NULL AND status < 400 AND html IS NOT NULL")


def drop_failed_pages(pages: DataFrame) -> DataFrame:
    """Filter out transport errors, HTTP errors and responses without a body."""
    return pages.filter(was_fetched())


def mark_duplicate_pages(pages: DataFrame) -> DataFrame:
    """Add `is_repeat`: true if the run has a `fetched` copy of the page with a lower `page_id`.

    The lookup holds only the few duplicated pages, which avoids shuffling the wide rows.
    """
    duplicates = (
        pages.filter("fetched AND region IS NOT NULL")
        .groupBy(*PAGE)
        .agg(F.min("page_id").alias("first_page_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    is_duplicate = F.expr("coalesce(page_id > first_page_id, false)")
    return (
        materialized_lookup_join(pages, duplicates, PAGE)
        .withColumn("is_repeat", is_duplicate)
        .drop("first_page_id")
    )


def scan_pages(
    pages: DataFrame,
    regions: Sequence[Region],
    max_pages: int = CrawlSettings.max_pages,
) -> DataFrame:
    """Return the run, page number and `outcome` of every stored page.

    Only `ok` pages are extracted. The other outcomes are `unknown_url`, `out_of_range`, `failed`
    and `repeat` (duplicate of an earlier fetch). Response bodies are read once and never shuffled.
    """
    tagged = tag_pages(pages, regions).select(
        "page_id", *PAGE, was_fetched().alias("fetched")
    )
    outcome = f"""CASE
        WHEN region IS NULL THEN 'unknown_url'
        WHEN page_no NOT BETWEEN 1 AND {max_pages} THEN 'out_of_range'
        WHEN NOT fetched THEN 'failed'
        WHEN is_repeat THEN 'repeat'
        ELSE 'ok'
    END AS outcome"""
    return mark_duplicate_pages(materialize(tagged)).selectExpr(
        "page_id", *PAGE, outcome
    )


def crawl_run_audit(
    pages: DataFrame,
    regions: Sequence[Region],
    max_pages: int = CrawlSettings.max_pages,
) -> DataFrame:
    """Summarize each run: counts by outcome, pages recovered on retry and missing page numbers."""
    attempts = (
        crawled_pages(pages, regions, max_pages)
        .groupBy(*PAGE)
        .agg(
            F.count_if(was_fetched()).alias("good"),
            F.count_if(~was_fetched()).alias("bad"),
        )
    )
    # A run has at most `max_pages` rows here, which bounds the collected list.
    fetched_page_numbers = "collect_list(if(good > 0, page_no, NULL))"
    return attempts.groupBy(*RUN).agg(
        F.expr("count_if(good > 0) AS ok_pages"),
        F.expr("sum(greatest(good - 1, 0)) AS repeat_pages"),
        F.expr("sum(bad) AS failed_pages"),
        F.expr("max(page_no) AS last_page_no"),
        F.expr("count_if(good > 0 AND bad > 0) AS recovered_pages"),
        F.expr(
            f"array_except(sequence(1, max(page_no)), {fetched_page_numbers}) AS missing_pages"
        ),
    )
