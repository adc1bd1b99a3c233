"""Price and area column expressions for listings."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentlens.functions.text import normalize_name_literal, normalize_name
from rentlens.schemas import AMOUNT
from rentlens.settings import DOLLARS, PESOS


def is_currency(label: Column | str, currency: str) -> Column:
    """Check whether a normalized label matches `currency`. A null label returns false."""
    return normalize_name(label).eqNullSafe(normalize_name_literal(currency))


def to_dollars(pesos: Column, rate: Column, decimals: int) -> Column:
    """Convert pesos to dollars using decimal division and HALF_UP rounding; null on overflow."""
    return F.round(pesos / rate, decimals).try_cast(AMOUNT)


def dollar_value(price_col: str, currency_col: str, rate: Decimal) -> Column:
    """Return the unrounded price in dollars, or null if the currency is not pesos or dollars."""
    amount = F.col(price_col).cast("double")
    converted = F.when(is_currency(currency_col, PESOS), amount / float(rate))
    return converted.when(is_currency(currency_col, DOLLARS), amount)


def price_per_m2(price: str = "price", area: str = "area_m2") -> Column:
    """Return rent per square metre as a double, or null unless the area is positive."""
    return F.expr(f"CASE WHEN {area} > 0 THEN double({price}) / double({area}) END")


def rounded_price_per_m2(price: str = "price", area: str = "area_m2") -> Column:
    """Return rent per square metre as a decimal rounded to cents, for exact comparisons."""
    return F.expr(
        f"CASE WHEN {area} > 0 THEN CAST({price} / {area} AS DECIMAL(20, 2)) END"
    )


def area_bin(area: Column | str = "area_m2") -> Column:
    """Bin the area to the nearest multiple of 10 m², rounding half up (45 becomes 50)."""
    return F.round(area, -1).cast("bigint")
