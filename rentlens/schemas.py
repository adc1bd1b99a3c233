"""Schema definitions for every table, from stored pages to clean listings."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
LOCAL_TIME = TimestampNTZType()
AMOUNT = DecimalType(18, 2)
UNIT_PRICE = DecimalType(20, 2)


def struct(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from `base_fields` followed by the given nullable columns."""
    return StructType(
        [*base_fields, *(StructField(*column) for column in columns.items())]
    )


SEARCH_PAGES = struct(
    page_id=LONG,
    url=TEXT,
    html=TEXT,
    status=INT,
    run_ts=LOCAL_TIME,
    stored_at=LOCAL_TIME,
)

CARD_FIELDS = (
    "id",
    "href",
    "address",
    "title",
    "location_text",
    "price_text",
    "currency",
    "expenses_text",
    "area_text",
    "bedrooms_text",
)
CARD = struct(card_pos=INT, has_anchor=BOOLEAN, **dict.fromkeys(CARD_FIELDS, TEXT))
LISTING_CARDS = struct(
    *struct(card_id=LONG, region=TEXT, run_ts=LOCAL_TIME, page_no=INT), *CARD
)

SNAPSHOT = struct(
    id=TEXT,
    link=TEXT,
    direccion=TEXT,
    titulo=TEXT,
    barrio=TEXT,
    sub_barrio=TEXT,
    precio=LONG,
    moneda=TEXT,
    expensas=LONG,
    superficie=DOUBLE,
    dormitorios=LONG,
    ambientes=LONG,
    fecha_scrape=LOCAL_TIME,
)
REGIONAL_SNAPSHOT = struct(*SNAPSHOT, region=TEXT)
SNAPSHOT_ROWS = struct(*REGIONAL_SNAPSHOT, loaded_at=LOCAL_TIME)
SNAPSHOT_FILES = struct(file_name=TEXT, content=TEXT, landed_at=LOCAL_TIME)
CURRENT_FIELDS = ("precio", "moneda", "expensas", "titulo", "region")
CURRENT_LISTINGS = struct(
    id=TEXT,
    first_seen=LOCAL_TIME,
    last_seen=LOCAL_TIME,
    **{name: REGIONAL_SNAPSHOT[name].dataType for name in CURRENT_FIELDS},
)

RAW_LISTINGS = struct(
    id=LONG,
    link=TEXT,
    address=TEXT,
    title=TEXT,
    district=TEXT,
    neighborhood=TEXT,
    price=AMOUNT,
    currency=TEXT,
    expenses=AMOUNT,
    surface_m2=AMOUNT,
    bedrooms=INT,
    rooms=INT,
)
CLEAN_NAMES = {"district": "city", "surface_m2": "area_m2"}
LISTING = struct(**{CLEAN_NAMES.get(f.name, f.name): f.dataType for f in RAW_LISTINGS})
CLEAN_LISTINGS = struct(*LISTING, state=TEXT, comuna=TEXT)

SCHEMAS_BY_TABLE = {
    "search_pages": SEARCH_PAGES,
    "listing_cards": LISTING_CARDS,
    "snapshot_files": SNAPSHOT_FILES,
    "snapshot_rows": SNAPSHOT_ROWS,
    "raw_listings": RAW_LISTINGS,
    "published_listings": CLEAN_LISTINGS,
    "crawl_regions": struct(region=TEXT, slug=TEXT, dedup=BOOLEAN),
    "place_rules": struct(
        rule_no=LONG,
        sets_column=TEXT,
        city_pattern=TEXT,
        neighborhood_is=TEXT,
        rule_kind=TEXT,
        rule_text=TEXT,
    ),
    "comuna_rules": struct(rule_no=LONG, neighborhood=TEXT, comuna=TEXT),
    "address_rules": struct(rule_no=LONG, address_text=TEXT, neighborhood=TEXT),
    "exchange_rates": struct(rate_date=DATE, ars_per_usd=AMOUNT),
}


class SchemaMismatch(ValueError):
    """Raised when an input does not match the schema a job expects."""


def require_schema(
    actual: StructType, expected: StructType, allow_extra: bool = False
) -> None:
    """Raise `SchemaMismatch` unless `actual` has the expected names and types, in any order."""
    actual_fields, expected_fields = (
        {field.simpleString() for field in schema} for schema in (actual, expected)
    )
    missing = expected_fields - actual_fields
    unexpected = set() if allow_extra else actual_fields - expected_fields
    if missing or unexpected:
        raise SchemaMismatch(
            f"missing columns: {sorted(missing)}; unexpected columns: {sorted(unexpected)}"
        )
