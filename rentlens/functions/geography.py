"""Column expressions for a listing's location: place, map unit and street block."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentlens.functions.text import first_match, normalize_name, plain_text
from rentlens.settings import CAPITAL

PLACE_COLUMNS = ("city", "neighborhood")
MAP_UNIT_COLUMNS = ("state", "unit")
AMBIGUOUS_NEIGHBORHOOD = "centro"


def place_keys() -> dict[str, Column]:
    """Return the normalized city and neighborhood, for use as grouping and join keys."""
    return {name: normalize_name(name) for name in PLACE_COLUMNS}


def map_unit() -> Column:
    """Return the area shown on the map: the comuna inside the capital, otherwise the county."""
    return normalize_name(F.expr(f"if(state = '{CAPITAL}', comuna, city)"))


def street_block(address: Column | str) -> Column:
    """Build a key from the street and its hundred block: `Calle Uno 1250` -> `calle uno#12`.

    Returns null if the street or house number is missing. The number is truncated as a string to
    avoid overflow.
    """
    street = F.nullif(F.lower(F.trim(first_match(address, r"\A[^0-9]+"))), F.lit(""))
    block_number = F.regexp_replace(
        first_match(address, "[0-9]+"), r"\A0+|[0-9]{1,2}\z", ""
    )
    return F.concat(street, F.lit("#"), block_number)


def plain_address(address: Column | str) -> Column:
    """Normalize an address and strip its optional tokens: `Av. Río al 200` -> `rio 200`."""
    optional_pattern = (
        r"\b(?:av|avda|avenida|calle|pasaje|pje)\b\.?\s*|\bal\s+(?=[0-9])|[.,]"
    )
    return F.regexp_replace(plain_text(address), optional_pattern, "")
