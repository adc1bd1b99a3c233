"""Load regions and place rules from manually maintained tables into settings objects.

Rules are compiled into column expressions, so applying them needs neither a join nor a shuffle.
"""

from pyspark.sql import SparkSession

from rentlens.settings import AddressRule, ComunaRule, PlaceRule, Region, RuleBook
from rentlens.sources.small import collect_at_most
from rentlens.sources.tables import load

MAX_RULES = 5_000


def _read(spark: SparkSession, data_dir: str, table_name: str, row_type: type) -> tuple:
    rows = collect_at_most(load(spark, data_dir, table_name), MAX_RULES, table_name)
    return tuple(row_type(*row) for row in sorted(rows, key=lambda row: row[0]))


def read_regions(spark: SparkSession, data_dir: str) -> tuple[Region, ...]:
    """Read the `crawl_regions` table."""
    return _read(spark, data_dir, "crawl_regions", Region)


def read_place_rules(spark: SparkSession, data_dir: str) -> tuple[PlaceRule, ...]:
    """Read the `place_rules` table."""
    return _read(spark, data_dir, "place_rules", PlaceRule)


def read_rule_book(spark: SparkSession, data_dir: str) -> RuleBook:
    """Read the `place_rules`, `comuna_rules` and `address_rules` tables into a `RuleBook`."""
    return RuleBook(
        read_place_rules(spark, data_dir),
        _read(spark, data_dir, "comuna_rules", ComunaRule),
        _read(spark, data_dir, "address_rules", AddressRule),
    )
