"""Market history: clean listings and KPIs for each scrape month.

An update cleans all restated months in a single job, with the month as an extra grouping key so
that deduplication and medians never span months. Each commit contains `listings` for the restated
months, `kpis` for all months, and a `months` manifest that maps each month to its commit directory
and input fingerprint.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens import schemas
from rentlens.functions.dates import month_start
from rentlens.functions.text import checksum
from rentlens.operators.cleaning import clean_listings
from rentlens.operators.market import market_kpis
from rentlens.operators.snapshots import to_raw_listings
from rentlens.settings import CleaningSettings, RuleBook
from rentlens.sources import files
from rentlens.sources.scratch import write_split
from rentlens.sources.small import collect_at_most, create_small_dataframe
from rentlens.sources.tables import Table, fingerprint

log = logging.getLogger(__name__)

_MAX_MONTHS = 120_000
_MONTHS = "month_start date, made_from string, folder string"
_LISTINGS = schemas.struct(*schemas.CLEAN_LISTINGS, month_start=schemas.DATE)


class MarketHistory:
    """Monthly clean tables in a directory. All state is persisted there, not held in memory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.updates = Table(spark, path)

    def _months(self) -> dict[date, tuple[str, str]]:
        if not (last_commit := self.updates.last()):
            return {}
        manifest_df = self.spark.read.schema(_MONTHS).parquet(
            f"{last_commit.path}/months"
        )
        return {
            row[0]: row[1:]
            for row in collect_at_most(manifest_df, _MAX_MONTHS, "months")
        }

    def _read(self, partition_dirs: list[str]) -> DataFrame:
        paths = [
            f"{self.updates.path}/{partition_dir}" for partition_dir in partition_dirs
        ]
        # A month has no partition directory if cleaning dropped all of its rows.
        if not (paths := [path for path in paths if files.exists(self.spark, path)]):
            return create_small_dataframe(self.spark, [], _LISTINGS)
        return self.spark.read.schema(_LISTINGS).parquet(*paths)

    def listings(self, *months: date) -> DataFrame:
        """Read clean listings, with `month_start`, for the given month start dates (default: all)."""
        manifest = self._months()
        return self._read([manifest[month][1] for month in months or manifest])

    def kpis(self) -> DataFrame:
        """Read the `market_kpis` for each `month_start` and `state`."""
        return self.spark.read.parquet(f"{self.updates.folder()}/kpis")

    def update(
        self,
        snapshots: DataFrame,
        rules: RuleBook,
        settings: CleaningSettings = CleaningSettings(),
    ) -> list[date]:
        """Restate the months whose rows, rules or settings have changed, and return those months.

        `snapshots` must contain all rows for each month it covers; other months are left unchanged.
        All restated months are committed atomically, so a failed update leaves the history intact.
        """
        schemas.require_schema(snapshots.schema, schemas.SNAPSHOT, allow_extra=True)
        with_month = snapshots.withColumn("month_start", month_start("fecha_scrape"))
        content_aggs = F.count("*"), checksum(*schemas.SNAPSHOT.names)
        input_fingerprint = F.concat_ws(
            "/", F.lit(fingerprint(rules, settings)), *content_aggs
        )
        fingerprints_df = (
            with_month.filter("month_start IS NOT NULL")
            .groupBy("month_start")
            .agg(input_fingerprint)
        )
        manifest = self._months()
        incoming_months = set(
            map(tuple, collect_at_most(fingerprints_df, _MAX_MONTHS, "months"))
        )
        changed_months = dict(
            incoming_months
            - {(month, digest) for month, (digest, _) in manifest.items()}
        )
        if not changed_months and self.updates.last():
            log.info("no month of %s has changed", self.updates.path)
            return []

        is_changed = F.col("month_start").isin(*changed_months)
        raw = to_raw_listings(with_month.filter(is_changed), "month_start")
        clean = clean_listings(raw, rules, settings, within=["month_start"]).select(
            _LISTINGS.names
        )
        with self.updates.transaction("update", append=True) as commit:
            listings_dir = f"{commit.path.rpartition('/')[2]}/listings"
            manifest |= {
                m: (digest, f"{listings_dir}/month={m}")
                for m, digest in changed_months.items()
            }
            with_partition_key = clean.withColumn("month", F.col("month_start"))
            write_split(with_partition_key, f"{commit.path}/listings", "month")
            restated = self._read([manifest[month][1] for month in changed_months])
            kpis = market_kpis(restated, ["month_start", "state"])
            if commit.number > 1:
                kpis = kpis.unionByName(self.kpis().filter(~is_changed))
            kpis.write.parquet(f"{commit.path}/kpis")
            entries = [(month, *entry) for month, entry in manifest.items()]
            create_small_dataframe(self.spark, entries, _MONTHS).write.parquet(
                f"{commit.path}/months"
            )
        log.info(
            "restated %s",
            ", ".join(f"{month:%Y-%m}" for month in sorted(changed_months)),
        )
        return sorted(changed_months)
