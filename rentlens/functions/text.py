"""Normalization, parsing and hashing helpers for Spanish text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
COMBINING_MARKS = "\N{COMBINING ACUTE ACCENT}\N{COMBINING TILDE}\N{COMBINING DIAERESIS}"
SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"


def normalize_name(text: Column | str) -> Column:
    """Lowercase a name and trim trailing spaces for comparison. Accents are preserved."""
    return F.lower(F.rtrim(text))


def normalize_name_literal(text: str) -> str:
    """Normalize a Python string the same way as `normalize_name`."""
    return text.rstrip(" ").lower()


def _translate_non_ascii(text: Column | str, chars: str, replacements: str) -> Column:
    """Apply `translate` only to non-ASCII values, since it is slow and many values are ASCII."""
    has_non_ascii = F.octet_length(text) > F.length(text)
    return F.coalesce(
        F.when(has_non_ascii, F.translate(text, chars, replacements)), text
    )


def without_acutes(text: Column | str) -> Column:
    """Replace acute vowels of either case with lowercase ASCII, and no-break spaces with spaces."""
    return _translate_non_ascii(text, f"áéíóúÁÉÍÓÚ{NO_BREAK_SPACE}", "aeiouaeiou ")


def plain_text(text: Column | str) -> Column:
    """Lowercase text and strip Spanish diacritics, both precomposed and combining."""
    source_chars = f"áéíóúüñÁÉÍÓÚÜÑ{NO_BREAK_SPACE}{COMBINING_MARKS}"
    return F.lower(_translate_non_ascii(text, source_chars, "aeiouunaeiouun "))


def first_match(text: Column | str, pattern: str) -> Column:
    """Return the first regex match, or null if there is none."""
    return F.regexp_substr(text, F.lit(pattern))


def parse_digits(text: Column | str) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint. Any other input returns null."""
    return first_match(text, r"\A[0-9]{1,18}\z").cast("bigint")


def distinct_words(text: Column | str, word_pattern: str = r"[\p{L}0-9]+") -> Column:
    """Return the distinct lowercased words in order of first occurrence."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(word_pattern), 0))


def digest(*values: Column | str) -> Column:
    """Hash values to a 32-byte SHA-256 key to reduce shuffle size. Nulls compare as equal."""
    return F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))


def checksum(*columns: str) -> Column:
    """Return an aggregate checksum of the columns that is independent of row order."""
    # xxhash64 skips nulls, so also hash a null flag per column to capture their positions.
    return F.sum(F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(28, 0)"))
