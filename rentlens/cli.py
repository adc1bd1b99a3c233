"""Command-line interface with one subcommand per job. List them with `python -m rentlens --help`."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rentlens import defaults, queries, schemas
from rentlens.functions.text import checksum
from rentlens.models.area import build_area_model
from rentlens.models.comuna import build_comuna_model
from rentlens.models.rent import build_rent_model
from rentlens.models.sale_ads import detect_sale_ads
from rentlens.models.same_flat import match_flats
from rentlens.models.segments import build_segments
from rentlens.operators.cleaning import conform_listings
from rentlens.operators.crawl_depth import plan_crawl_depth
from rentlens.plans import (
    cleaning,
    compaction,
    extraction,
    loading,
    releasing,
    reporting,
)
from rentlens.plans.market_history import MarketHistory
from rentlens.plans.selectors import learned_layout, relearn_selectors
from rentlens.session import get_or_create_session
from rentlens.settings import (
    CardLayout,
    CleaningSettings,
    CrawlSettings,
    Region,
    RuleBook,
)
from rentlens.sources import snapshot_csv
from rentlens.sources.rules import read_regions, read_rule_book
from rentlens.sources.tables import Table, fingerprint, read_table
from rentlens.streaming import crawl, listings
from rentlens.streaming.memory import HORIZON
from rentlens.streaming.sinks import catch_up, follow


def _positive(text: str) -> Decimal:
    if not re.fullmatch(r"[0-9]+(\.[0-9]+)?", text) or not Decimal(text):
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive number")
    return Decimal(text)


_OPTIONS = {
    "rules": {
        "metavar": "DIR",
        "help": "folder of region and rule tables (default: built in)",
    },
    "regions": {
        "nargs": "+",
        "metavar": "TAG",
        "help": "regions to work on (default: all)",
    },
    "host": {"default": CrawlSettings.host, "help": "site name that links start with"},
    "selectors": {
        "metavar": "DIR",
        "help": "output of learn-selectors, for changed markup",
    },
    "percent": {
        "type": int,
        "default": 95,
        "help": "share of the new ads that a crawl must reach",
    },
    "horizon": {
        "default": HORIZON,
        "help": "how far back keys stay in the state store",
    },
    "rate": {
        "type": _positive,
        "default": CleaningSettings.ars_per_usd,
        "help": "pesos a dollar",
    },
    "live": {
        "metavar": "CLEAN",
        "required": True,
        "help": "published table to replace",
    },
    "limit": {
        "type": _positive,
        "default": releasing.DRIFT_LIMIT,
        "help": "greatest distance",
    },
    "keep": {"type": int, "default": 1, "help": "superseded versions to keep"},
    "megabytes": {
        "type": int,
        "default": compaction.TARGET_FILE_BYTES >> 20,
        "help": "size of a file",
    },
    "csv": {
        "action": "store_true",
        "help": "the source is a CSV snapshot folder, not Parquet",
    },
    "seed": {"metavar": "RAW", "help": "raw table that a new warehouse starts from"},
    "published": {
        "metavar": "CLEAN",
        "required": True,
        "help": "clean table that sets the norms",
    },
    "follow": {
        "action": "store_true",
        "help": "keep running instead of stopping when caught up",
    },
    "name": {
        "required": True,
        "choices": sorted(queries.catalog()),
        "metavar": "QUERY",
    },
}


class Call(argparse.Namespace):
    """Parsed command-line arguments, with helpers that load the inputs they refer to."""

    @property
    def spark(self) -> SparkSession:
        return get_or_create_session()

    def rule_book(self) -> RuleBook:
        return read_rule_book(self.spark, self.rules) if self.rules else defaults.RULES

    def all_regions(self) -> Sequence[Region]:
        return read_regions(self.spark, self.rules) if self.rules else defaults.REGIONS

    def chosen_regions(self) -> Sequence[Region]:
        regions_by_tag = {region.region: region for region in self.all_regions()}
        if unknown := set(self.regions or ()) - set(regions_by_tag):
            raise SystemExit(
                f"unknown regions {sorted(unknown)}; choose from {sorted(regions_by_tag)}"
            )
        return [regions_by_tag[tag] for tag in self.regions or regions_by_tag]

    def crawl(self) -> CrawlSettings:
        return CrawlSettings(host=self.host, layout=self.layout())

    def layout(self) -> CardLayout:
        return (
            learned_layout(self.spark, self.selectors)
            if self.selectors
            else CardLayout()
        )

    def cleaning(self) -> CleaningSettings:
        return CleaningSettings(ars_per_usd=self.rate)

    def pages(self) -> DataFrame:
        return read_table(
            self.spark, self.source, schemas.SEARCH_PAGES, allow_extra=True
        )

    def snapshots(self) -> DataFrame:
        if self.csv:
            return snapshot_csv.read_snapshots(self.spark, self.source)
        return read_table(
            self.spark, self.source, schemas.REGIONAL_SNAPSHOT, allow_extra=True
        )

    def raw(self, path: str | None = None) -> DataFrame:
        return read_table(self.spark, path or self.source, schemas.RAW_LISTINGS)

    def clean(self, path: str | None = None) -> DataFrame:
        return read_table(
            self.spark, path or self.source, schemas.CLEAN_LISTINGS, allow_extra=True
        )


Job = Callable[[Call], DataFrame | DataStreamWriter | None]
_COMMANDS: dict[Job, tuple[str, ...]] = {}


def _register_command(*options: str) -> Callable[[Job], Job]:
    """Register a job as a subcommand. `main` shows a returned DataFrame or runs a returned stream."""

    def register(job: Job) -> Job:
        _COMMANDS[job] = options
        return job

    return register


@_register_command("rules", "regions", "host", "selectors")
def extract(ctx: Call) -> DataFrame:
    """Extract CSV snapshots per region and run from stored pages, and show the failed pages."""
    extraction.extract_listings(
        ctx.pages(), ctx.chosen_regions(), ctx.output, ctx.crawl()
    )
    return extraction.failed_pages(ctx.spark, ctx.output)


@_register_command("rules", "regions", "host", "selectors")
def resume(ctx: Call) -> DataFrame:
    """Resume extraction for runs that are incomplete or have new pages, and show those runs."""
    regions = ctx.chosen_regions()
    return extraction.resume_extraction(ctx.pages(), regions, ctx.output, ctx.crawl())


@_register_command()
def learn_selectors(ctx: Call) -> DataFrame:
    """Learn new CSS class selectors for missing fields from stored pages, and backfill the cards."""
    return relearn_selectors(ctx.pages(), ctx.output).filter("adopted")


@_register_command("percent")
def plan_crawl(ctx: Call) -> DataFrame:
    """Count new ads per region and page from a card log, and show each region's page limit."""
    cards_df = read_table(
        ctx.spark, ctx.source, schemas.LISTING_CARDS, allow_extra=True
    )
    plan_df = Table(ctx.spark, ctx.output).replace(
        plan_crawl_depth(cards_df, ctx.percent)
    )
    return plan_df.select("region", "page_limit").distinct().sort("region")


@_register_command()
def list_snapshots(ctx: Call) -> DataFrame:
    """List the committed outputs in a snapshot directory, and show those that can be deleted."""
    outputs_df = Table(ctx.spark, ctx.output).replace(
        snapshot_csv.list_committed_outputs(ctx.spark, ctx.source)
    )
    return outputs_df.filter("NOT is_current")


@_register_command("csv")
def export_snapshots(ctx: Call) -> None:
    """Export a snapshot table to CSV, split by region and run."""
    snapshot_csv.write_snapshots(ctx.snapshots(), ctx.output)


@_register_command()
def import_snapshots(ctx: Call) -> None:
    """Import a directory of delivered CSV files into a snapshot table and a quarantine table."""
    loading.import_deliveries(ctx.spark, ctx.source, ctx.output)


@_register_command("csv")
def load_raw(ctx: Call) -> None:
    """Load snapshots into the raw table."""
    loading.load_raw_table(ctx.snapshots(), ctx.output)


@_register_command("csv")
def price_history(ctx: Call) -> None:
    """Build each ad's price history from snapshots."""
    loading.publish_price_history(ctx.snapshots(), ctx.output)


@_register_command()
def upsert(ctx: Call) -> None:
    """Upsert loaded snapshots month by month, keeping one current row per ad."""
    snapshots_df = read_table(
        ctx.spark, ctx.source, schemas.SNAPSHOT_ROWS, allow_extra=True
    )
    loading.upsert_current_listings(snapshots_df, ctx.output)


@_register_command()
def store_snapshots(ctx: Call) -> None:
    """Idempotently append a batch of loaded snapshots to the monthly snapshot store."""
    batch_df = read_table(
        ctx.spark, ctx.source, schemas.SNAPSHOT_ROWS, allow_extra=True
    )
    # Include a content checksum in the batch id, since a later batch may reuse the file name.
    batch_id = fingerprint(
        sorted(batch_df.inputFiles()),
        batch_df.agg(checksum(*batch_df.columns)).first()[0],
    )
    compaction.SnapshotStore(ctx.spark, ctx.output).append(batch_df, batch_id)


@_register_command("keep", "megabytes")
def compact(ctx: Call) -> DataFrame:
    """Compact the snapshot store's small files, and report results and expired folders per month."""
    store = compaction.SnapshotStore(ctx.spark, ctx.source)
    compaction_df = store.compact(ctx.megabytes << 20)
    report_df = compaction_df.join(store.describe(store.expire(ctx.keep)), "month")
    return Table(ctx.spark, ctx.output).replace(report_df).sort("month")


@_register_command("rules", "rate")
def clean(ctx: Call) -> None:
    """Rebuild the clean table from the raw table, and log the first 100 rows."""
    rules, settings = ctx.rule_book(), ctx.cleaning()
    cleaning.rebuild_clean_table(ctx.spark, ctx.source, ctx.output, rules, settings)


@_register_command("rules", "rate", "seed")
def refresh(ctx: Call) -> DataFrame:
    """Load a directory of delivered CSV files into a warehouse, and show the clean table changes."""
    rules, settings = ctx.rule_book(), ctx.cleaning()
    if ctx.seed:
        cleaning.initialize_warehouse(ctx.raw(ctx.seed), ctx.output, rules, settings)
    return cleaning.refresh_clean_table(
        ctx.spark, ctx.source, ctx.output, rules, settings
    )


@_register_command("rules", "rate")
def audit(ctx: Call) -> DataFrame:
    """Quarantine the raw table rows that cleaning drops, and show row counts per step."""
    return cleaning.audit_cleaning(
        ctx.raw(), ctx.output, ctx.rule_book(), ctx.cleaning()
    )


@_register_command("rules")
def verify(ctx: Call) -> DataFrame:
    """Split the clean table into valid and quarantined rows, and show failures per check."""
    return releasing.verify_clean_table(ctx.clean(), ctx.output, ctx.rule_book())


@_register_command("live", "limit")
def release(ctx: Call) -> DataFrame:
    """Promote a new clean table to live unless it has drifted; the output holds the drift review."""
    drift_df = releasing.release_unless_drifted(
        ctx.clean(), ctx.live, ctx.output, ctx.limit
    )
    return drift_df.sort("geo_level", "state", "unit", "field_name")


@_register_command("csv", "rules", "rate")
def market_history(ctx: Call) -> DataFrame:
    """Build monthly clean tables from snapshots, recomputing only changed months, and show KPIs."""
    history = MarketHistory(ctx.spark, ctx.output)
    history.update(ctx.snapshots(), ctx.rule_book(), ctx.cleaning())
    return history.kpis().sort("month_start", "state")


@_register_command()
def load_model(ctx: Call) -> None:
    """Load the clean table into the dashboard's data model of places and listings."""
    releasing.load_data_model(ctx.clean(), ctx.output)


@_register_command()
def dashboard(ctx: Call) -> DataFrame:
    """Refresh the four dashboard tables from the clean table, and show the overview."""
    return reporting.refresh_dashboard(ctx.clean(), ctx.output).sort(
        "geo_level", "state", "unit"
    )


@_register_command("rules", "regions", "host", "selectors", "rate")
def report(ctx: Call) -> DataFrame:
    """Run the pipeline from stored pages to market KPIs, resuming after the last completed stage."""
    inputs = ctx.pages(), ctx.chosen_regions(), ctx.rule_book()
    return reporting.market_report(*inputs, ctx.output, ctx.crawl(), ctx.cleaning())


@_register_command("name")
def query(ctx: Call) -> DataFrame:
    """Run a predefined query on a data directory and save the result."""
    result_df = queries.catalog()[ctx.name](ctx.spark, ctx.source)
    return Table(ctx.spark, ctx.output).replace(result_df)


@_register_command()
def learn_rents(ctx: Call) -> DataFrame:
    """Train a rent model on the clean table, write predictions and show the test error."""
    build_rent_model(ctx.clean(), ctx.output)
    return Table(ctx.spark, f"{ctx.output}/report").read()


@_register_command("rate")
def learn_areas(ctx: Call) -> DataFrame:
    """Train an area model on the raw table, write predictions and show the test error."""
    build_area_model(ctx.raw(), ctx.output, ctx.cleaning())
    return Table(ctx.spark, f"{ctx.output}/report").read()


@_register_command()
def learn_comunas(ctx: Call) -> DataFrame:
    """Train a comuna classifier on the clean table, write predictions and show the test accuracy."""
    build_comuna_model(ctx.clean(), ctx.output)
    return Table(ctx.spark, f"{ctx.output}/report").read()


@_register_command()
def learn_segments(ctx: Call) -> DataFrame:
    """Cluster the clean table into market segments, label each listing and show the segments."""
    segmented_df = build_segments(ctx.clean(), ctx.output)
    Table(ctx.spark, f"{ctx.output}/predictions").replace(segmented_df)
    return Table(ctx.spark, f"{ctx.output}/segments").read().sort("segment_no")


@_register_command("rate")
def learn_sale_ads(ctx: Call) -> DataFrame:
    """Detect sale ads among dollar-priced raw listings, and compare with the fixed thresholds."""
    predictions_df = detect_sale_ads(
        conform_listings(ctx.raw()), ctx.output, ctx.cleaning()
    )
    saved_df = Table(ctx.spark, f"{ctx.output}/predictions").replace(predictions_df)
    return (
        saved_df.groupBy("kind", "kind_by_limits")
        .count()
        .sort("kind", "kind_by_limits")
    )


@_register_command("rate")
def learn_same_flats(ctx: Call) -> DataFrame:
    """Match ads in the raw table that refer to the same flat, and show the learned weights."""
    matches_df = match_flats(conform_listings(ctx.raw()), ctx.output, ctx.cleaning())
    Table(ctx.spark, f"{ctx.output}/predictions").replace(matches_df)
    return (
        Table(ctx.spark, f"{ctx.output}/weights")
        .read()
        .sort("depth", "comparison", "level")
    )


@_register_command("rules", "regions", "selectors", "horizon", "follow")
def watch_new_ads(ctx: Call) -> DataStreamWriter:
    """Stream pages and emit the first occurrence of each ad per run."""
    options = ctx.chosen_regions(), CrawlSettings(layout=ctx.layout()), ctx.horizon
    return crawl.emit_first_seen(ctx.spark, ctx.source, ctx.output, *options)


@_register_command("rules", "horizon", "follow")
def watch_early_stop(ctx: Call) -> DataStreamWriter:
    """Stream cards and track each run's early-stop page."""
    return crawl.track_early_stop(
        ctx.spark, ctx.source, ctx.output, ctx.all_regions(), horizon=ctx.horizon
    )


@_register_command("rules", "follow")
def watch_fetch_health(ctx: Call) -> DataStreamWriter:
    """Stream pages and count failed and late requests."""
    return crawl.watch_fetch_health(
        ctx.spark, ctx.source, ctx.output, ctx.all_regions()
    )


@_register_command("rules", "rate", "follow")
def watch_deliveries(ctx: Call) -> DataStreamWriter:
    """Stream delivered CSV files and write cleaned listings."""
    rules, settings = ctx.rule_book(), ctx.cleaning()
    return listings.clean_snapshots(ctx.spark, ctx.source, ctx.output, rules, settings)


@_register_command("published", "rules", "rate", "follow")
def watch_bargains(ctx: Call) -> DataStreamWriter:
    """Stream snapshots and emit alerts for underpriced ads."""
    published_df = ctx.clean(ctx.published)
    rules = ctx.rule_book().places
    return listings.alert_on_bargains(
        ctx.spark, ctx.source, ctx.output, published_df, rules, ctx.cleaning()
    )


@_register_command("horizon", "follow")
def watch_prices(ctx: Call) -> DataStreamWriter:
    """Stream snapshots and track each ad's price increases and decreases."""
    return listings.follow_price_changes(ctx.spark, ctx.source, ctx.output, ctx.horizon)


@_register_command("follow")
def watch_lines(ctx: Call) -> DataStreamWriter:
    """Stream clean listings and fit a linear regression of rent on size per map unit."""
    return listings.fit_unit_lines(ctx.spark, ctx.source, ctx.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "rentlens", description="Rental-listing jobs on Spark."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for job, options in _COMMANDS.items():
        name = job.__name__.replace("_", "-")
        summary = inspect.getdoc(job)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        subparser.add_argument("source", help="table or folder to read")
        subparser.add_argument("output", help="folder to write to")
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    ctx = _build_parser().parse_args(arguments, Call())
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rentlens").setLevel(logging.INFO)
    try:
        result = ctx.job(ctx)
    except schemas.SchemaMismatch as exc:
        raise SystemExit(
            f"the input is not the table that this job reads: {exc}"
        ) from None
    if isinstance(result, DataFrame):
        result.show(100, truncate=60)
    elif result is not None:
        run_stream = follow if ctx.follow else catch_up
        run_stream(ctx.spark, result)
