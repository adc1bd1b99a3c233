"""Parse typed values from locale-formatted listing card text. Unparseable text yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentlens.functions.literals import typed_literal
from rentlens.functions.text import NON_SPACE, SPACE, first_match, parse_digits
from rentlens.settings import CAPITAL, DOLLARS

# Spanish number words from one to ten, used for room counts in titles.
NUMBER_WORDS = (
    "uno",
    "dos",
    "tres",
    "cuatro",
    "cinco",
    "seis",
    "siete",
    "ocho",
    "nueve",
    "diez",
)
STUDIO = "monoambiente"
LOCATION_PREFIX = "Departamento en Alquiler en "


def build_link(href: Column | str, host: str) -> Column:
    """Build the ad's URL, without a scheme."""
    return F.concat(F.lit(host), href)


def parse_price(text: Column | str) -> Column:
    """The first amount in a price line: `$ 705.000 + $141.000` gives 705000.

    Dots and commas both count as thousands separators, as rents are posted without cents.
    """
    amounts = F.replace(F.translate(text, "$.", ""), F.lit(DOLLARS))
    return parse_digits(F.replace(first_match(amounts, f"{NON_SPACE}+"), F.lit(",")))


def parse_expenses(text: Column | str) -> Column:
    """Parse the building fees in pesos from the end of the first line: `+ $9.500` -> 9500."""
    amount = F.substring_index(F.substring_index(text, "\n", 1), "$", -1)
    digits = F.regexp_extract(
        F.replace(amount, F.lit(".")), rf"\A{SPACE}*([0-9]+){SPACE}*\z", 1
    )
    return parse_digits(digits)


def parse_area(text: Column | str) -> Column:
    """Parse an area in square metres with a decimal comma or point: `43,50 m²` -> 43.5."""
    number = F.translate(F.substring_index(text, " ", 1), ",", ".")
    return first_match(number, r"\A[0-9]{1,18}(\.[0-9]+)?\z").cast("double")


def parse_bedrooms(text: Column | str) -> Column:
    """Parse the leading bedroom count: `2 dorm.` -> 2."""
    return parse_digits(F.substring_index(text, " ", 1))


def parse_rooms(title: Column | str) -> Column:
    """Parse a title's room count (ambientes), trying digits, number words, then the studio keyword.

    A number word followed by `amb` with no space is not parsed, and prevents any later number word
    from matching.
    """
    text = F.lower(title)
    digits = first_match(text, rf"(?<![0-9])[0-9]++(?={SPACE}*amb)")
    word_match = first_match(text, rf"(?:{'|'.join(NUMBER_WORDS)}){SPACE}*amb")
    word_to_digits = typed_literal(
        {word: n for n, word in enumerate(NUMBER_WORDS, 1)}, "map<string, string>"
    )
    word_digits = F.try_element_at(word_to_digits, first_match(word_match, "[a-z]+"))
    return F.coalesce(
        parse_digits(F.coalesce(digits, word_digits)), F.when(text.contains(STUDIO), 1)
    )


def split_location(
    text: Column | str, prefix_length: int = len(LOCATION_PREFIX)
) -> Column:
    """Split a heading into a struct of the parent location (`barrio`) and its child (`sub_barrio`).

    If the parent is the capital, `barrio` holds the neighborhood and `sub_barrio` is null.
    """
    location = F.substr(text, F.lit(prefix_length + 1))
    child = F.substring_index(location, ", ", 1)
    parent = F.substring_index(location, ", ", -1)
    has_sub_barrio = parent != CAPITAL
    return F.struct(
        F.when(has_sub_barrio, parent).otherwise(child).alias("barrio"),
        F.when(has_sub_barrio, child).alias("sub_barrio"),
    )
