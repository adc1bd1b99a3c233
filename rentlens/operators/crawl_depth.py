"""Estimate the crawl depth needed to discover new listings in each region."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.operators.joins import materialized_lookup_join
from rentlens.operators.pages import PAGE
from rentlens.settings import CrawlSettings
from rentlens.sources.scratch import materialize


def _count_new_ads_per_page(cards: DataFrame, max_pages: int) -> DataFrame:
    """For each page with a listing id, count `new_ads`: listings not seen earlier in the region."""
    ads = cards.filter(
        f"has_anchor AND id IS NOT NULL AND page_no BETWEEN 1 AND {max_pages}"
    )
    first_page = F.min(F.struct("run_ts", "page_no")).alias("first")
    first_seen = (
        ads.groupBy("region", "id").agg(first_page).selectExpr("region", "first.*", "1")
    )
    new_ad_flags = ads.selectExpr(*PAGE, "0 AS new_ads").union(first_seen)
    return new_ad_flags.groupBy(*PAGE).agg(F.sum("new_ads").alias("new_ads"))


def plan_crawl_depth(
    cards: DataFrame, percent: int = 95, max_pages: int = CrawlSettings.max_pages
) -> DataFrame:
    """Count non-empty `runs` and `new_ads` per region and `page_no`, and suggest a `page_limit`.

    `reached_share` is the cumulative share of the region's new listings up to this page, and the
    limit is the first page that reaches `percent`. Every listing is new in a region's first run, so
    that run is only a baseline. Regions with no new listings since get null shares and `max_pages`.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be above 0 and at most 100, not {percent}")
    page_counts = materialize(_count_new_ads_per_page(cards, max_pages))
    first_runs = page_counts.groupBy("region").agg(F.min("run_ts").alias("first_run"))
    # Each window partition has at most `max_pages` rows.
    region_window = Window.partitionBy("region")
    cumulative, total = (
        F.sum("new_ads").over(w)
        for w in (region_window.orderBy("page_no"), region_window)
    )
    candidate_limit = F.expr(
        f"if(total > 0 AND 100 * reached >= {percent} * total, page_no, NULL)"
    )
    return (
        materialized_lookup_join(page_counts, first_runs, ["region"])
        .filter("run_ts > first_run")
        .groupBy("region", "page_no")
        .agg(F.count("*").alias("runs"), F.sum("new_ads").alias("new_ads"))
        .withColumns({"reached": cumulative, "total": total})
        .withColumn("reached_share", F.try_divide("reached", "total"))
        .withColumn(
            "page_limit",
            F.coalesce(F.min(candidate_limit).over(region_window), F.lit(max_pages)),
        )
        .drop("reached", "total")
    )
