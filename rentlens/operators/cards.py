"""Parse page HTML into listing cards and convert the cards to typed snapshot rows."""

from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from rentlens import schemas
from rentlens.functions import card_fields, markup
from rentlens.functions.text import SPACE
from rentlens.operators.pages import drop_failed_pages
from rentlens.settings import CardLayout, CrawlSettings

# Pickle the markup module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(markup)

# Spark sends Python workers batches of 100 rows regardless of size, so split the HTML into chunks.
_CHUNK_BYTES = 32 * 1024
_HTML_CHUNKS_SQL = f"""transform(
    sequence(0, length(html), {_CHUNK_BYTES}),
    sent -> struct(
        substr(html, sent + 1, {_CHUNK_BYTES}) AS piece,
        length(html) - sent < {_CHUNK_BYTES} AS is_last
    )
)"""

# Snapshot column -> (source text column, parser).
_NUMERIC_FIELDS = {
    "precio": ("price_text", card_fields.parse_price),
    "expensas": ("expenses_text", card_fields.parse_expenses),
    "superficie": ("area_text", card_fields.parse_area),
    "dormitorios": ("bedrooms_text", card_fields.parse_bedrooms),
}


def parse_cards(
    pages: DataFrame,
    layout: CardLayout = CardLayout(),
    parser_cls: type[markup.CardParser] = markup.CardParser,
    card_schema: StructType = schemas.CARD,
) -> DataFrame:
    """Replace `html` with a `cards` array, which is null for pages without a body.

    Each Python worker buffers only the current page and a few megabytes of pending input,
    regardless of page count or size, and emits each page's cards immediately. A `parser_cls` that
    extracts additional fields requires a matching `card_schema`.
    """
    parser = parser_cls(layout.card, layout.id_attribute, layout.field_tokens())

    # A plain UDF would buffer the cards of 100 pages, and Arrow would batch thousands of bodies.
    @F.udtf(returnType=schemas.struct(cards=ArrayType(card_schema)), useArrow=False)
    class PageCards:
        def __init__(self):
            self.received = bytearray()

        def eval(self, chunk: bytes | None, is_last: bool | None) -> Iterator[tuple]:
            if chunk is None:
                yield (None,)
                return
            self.received += chunk
            if is_last:
                body, self.received = self.received.decode(), bytearray()
                yield (parser.read(body),)

    # A body may be truncated in the middle of a multi-byte character.
    utf8_pages = pages.withColumn("html", F.make_valid_utf8("html").cast("binary"))
    # Do not shuffle between chunking and parsing: a page's chunks must arrive in order.
    chunks = utf8_pages.withColumn("html", F.explode_outer(F.expr(_HTML_CHUNKS_SQL)))
    chunk_col = F.col("html").outer()
    return chunks.lateralJoin(
        PageCards.asDeterministic()(chunk_col.piece, chunk_col.is_last)
    ).drop("html")


def card_rows(parsed_pages: DataFrame) -> DataFrame:
    """Flatten the output of `parse_cards` to one row per card."""
    return parsed_pages.selectExpr("* EXCEPT (cards)", "inline(cards)")


def explode_cards(pages: DataFrame, layout: CardLayout = CardLayout()) -> DataFrame:
    """Return one row per card: the page's other columns, then the card's position and raw fields."""
    return card_rows(parse_cards(pages, layout))


def parse_numeric_fields() -> dict[str, Column]:
    """Return expressions that parse rent, expenses, area and bedrooms, keyed by snapshot column."""
    return {
        name: parse(text_col) for name, (text_col, parse) in _NUMERIC_FIELDS.items()
    }


def to_snapshot(cards: DataFrame, host: str = CrawlSettings.host) -> DataFrame:
    """Convert cards to typed snapshot rows with their run's timestamp and region."""
    typed = cards.withColumns(
        {
            "link": card_fields.build_link("href", host),
            "place": card_fields.split_location("location_text"),
            "ambientes": card_fields.parse_rooms("title"),
            **parse_numeric_fields(),
        }
    )
    renamed = typed.select("*", "place.*").withColumnsRenamed(
        {
            "address": "direccion",
            "title": "titulo",
            "currency": "moneda",
            "run_ts": "fecha_scrape",
        }
    )
    return renamed.selectExpr(
        *(
            (
                f"nullif({f.name}, '') AS {f.name}"
                if f.dataType == schemas.TEXT
                else f.name
            )
            for f in schemas.REGIONAL_SNAPSHOT
        )
    )


def count_parse_failures(cards: DataFrame) -> DataFrame:
    """Count numeric parse failures by field and text pattern, e.g. `9m²` for `45m²`."""
    unparsed_by_field = F.map_from_arrays(
        F.lit([name for name, _ in _NUMERIC_FIELDS.values()]),
        F.array(
            *(
                F.when(parse(name).isNull(), F.col(name))
                for name, parse in _NUMERIC_FIELDS.values()
            )
        ),
    )
    text_pattern = F.regexp_replace(
        F.regexp_replace("text", "[0-9]+", "9"), f"{SPACE}+", " "
    )
    return (
        cards.select(
            "card_id", F.explode(unparsed_by_field).alias("field_name", "text")
        )
        .filter("text IS NOT NULL")
        .groupBy("field_name", text_pattern.alias("text_shape"))
        .agg(F.count("*").alias("cards"), F.min("card_id").alias("example_card_id"))
    )


def selector_coverage(pages: DataFrame, layout: CardLayout = CardLayout()) -> DataFrame:
    """Compute the daily selector match rate for each card field.

    A field is flagged as `drifted` on days when its match rate is below half its overall rate,
    which suggests that the site's markup has changed.
    """
    bodies = drop_failed_pages(pages).selectExpr("date(run_ts) AS run_day", "html")
    match_counts_sql = ", ".join(
        f"'{field}', count_if({field} <> '')" for field in schemas.CARD_FIELDS
    )
    daily_counts = (
        explode_cards(bodies, layout)
        .filter("has_anchor")
        .groupBy("run_day")
        .agg(F.count("*").alias("cards"), F.expr(f"map({match_counts_sql}) AS found"))
        .selectExpr("run_day", "cards", "explode(found) AS (field_name, cards_found)")
    )
    field_window = Window.partitionBy("field_name")
    total_cards, total_found = (
        F.sum(name).over(field_window).cast("decimal(18, 0)")
        for name in ("cards", "cards_found")
    )
    return daily_counts.select(
        "run_day",
        "field_name",
        "cards",
        "cards_found",
        F.expr("cards_found / cards AS found_share"),
        (F.col("cards_found") * 2 * total_cards < total_found * F.col("cards")).alias(
            "drifted"
        ),
    )
