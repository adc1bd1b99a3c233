"""Settings and rule types for the extraction and cleaning jobs."""

from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple

CAPITAL = "Capital Federal"
SUBURBS = "Gran Buenos Aires"
PESOS = "$"
DOLLARS = "USD"


@dataclass(frozen=True)
class CardLayout:
    """CSS classes and the ID attribute used in the site's listing card markup.

    `fallbacks` holds (field name, CSS class) pairs to try when a card lacks the primary class.
    """

    card: str = "listing__item"
    id_attribute: str = "data-item-card"
    address: str = "card__address"
    title: str = "card__title"
    location_text: str = "card__title--primary"
    price_text: str = "card__price"
    currency: str = "card__currency"
    expenses_text: str = "card__expenses"
    area_icon: str = "basico1-icon-superficie_cubierta"
    bedrooms_icon: str = "basico1-icon-cantidad_dormitorios"
    fallbacks: tuple[tuple[str, str], ...] = ()

    def field_tokens(self) -> dict[str, list[str]]:
        """Map each field selected by CSS class to its candidate classes, in priority order."""
        text_fields = (
            "address",
            "title",
            "location_text",
            "price_text",
            "currency",
            "expenses_text",
        )
        tokens = {field: [getattr(self, field)] for field in text_fields}
        tokens |= {"area_text": [self.area_icon], "bedrooms_text": [self.bedrooms_icon]}
        for field, token in self.fallbacks:
            tokens[field].append(token)
        return tokens


@dataclass(frozen=True)
class CrawlSettings:
    """Settings for selecting a crawl run's stored pages and cards and building its URLs."""

    host: str = "avisos.example"
    max_pages: int = 50
    stop_after_repeats: int = 5
    layout: CardLayout = CardLayout()


@dataclass(frozen=True)
class CleaningSettings:
    """Exchange rate and plausibility thresholds used to clean listings.

    A dollar price is treated as pesos if it exceeds `pesos_above`, or if it exceeds
    `rental_pesos_above` and the title contains `rental_keyword`. Listings still priced above
    `max_usd_rent` dollars after that correction are treated as sales.
    """

    ars_per_usd: Decimal = Decimal(1410)
    pesos_above: int = 390_000
    rental_pesos_above: int = 65_000
    rental_keyword: str = "alquiler"
    max_usd_rent: int = 30_000
    wrong_expense_ids: tuple[int, ...] = (14122968,)
    min_area_m2: int = 14

    def __post_init__(self) -> None:
        if not self.ars_per_usd > 0:
            raise ValueError(
                f"the exchange rate must be positive, not {self.ars_per_usd}"
            )


class Region(NamedTuple):
    """A crawled region. With `dedup`, its runs deduplicate listings and stop early."""

    region: str
    slug: str
    dedup: bool = True


class PlaceRule(NamedTuple):
    """Rewrites `sets_column` where the city matches `city_pattern` (`%` is a wildcard).

    `rule_kind` is `set` (use `rule_text`), `old_city` (use the original city) or `remove`
    (delete `rule_text`). If set, `neighborhood_is` restricts the rule to that neighborhood.
    """

    rule_no: int
    sets_column: str
    city_pattern: str
    neighborhood_is: str | None
    rule_kind: str
    rule_text: str | None


class ComunaRule(NamedTuple):
    """Maps a Capital Federal neighborhood to its comuna."""

    rule_no: int
    neighborhood: str
    comuna: str


class AddressRule(NamedTuple):
    """Maps downtown addresses containing `address_text` to the correct neighborhood."""

    rule_no: int
    address_text: str
    neighborhood: str


class RuleBook(NamedTuple):
    """All place rules for the cleaning job. In each list, the lowest matching `rule_no` applies."""

    places: tuple[PlaceRule, ...]
    comunas: tuple[ComunaRule, ...]
    addresses: tuple[AddressRule, ...]
