"""The cleaning queries in plain DuckDB SQL. Each step is a query over a table named `given`."""

import re

from rentlens.schemas import LISTING


def name_key(column: str) -> str:
    """Build SQL that lowercases a name and trims trailing spaces for comparison."""
    return f"lower(rtrim({column}, ' '))"


def exact_median(value: str) -> str:
    """Build SQL for a decimal median, widening the scale so interpolation stays exact."""
    return f"median(CAST({value} AS DECIMAL(30, 6)))"


def rounded_quotient(dividend: str, divisor: str, decimals: int) -> str:
    """Build SQL to divide and round half away from zero, in integers since `/` uses doubles."""
    numerator, denominator = (
        f"CAST({v}::DECIMAL(30, 2) * 100 AS HUGEINT)" for v in (dividend, divisor)
    )
    scaled_quotient = f"sign({numerator}) * ((2 * abs({numerator}) * {10**decimals} + {denominator}) // (2 * {denominator}))"
    return f"(CAST({scaled_quotient} AS DECIMAL(30, 0)) * {10**-decimals})"


def pesos_to_dollars(pesos: str, rate: str, decimals: int) -> str:
    """Build SQL that converts pesos to dollars, rounded to `decimals` places."""
    return f"TRY_CAST({rounded_quotient(pesos, rate, decimals)} AS DECIMAL(18, 2))"


def chain_steps(source: str, *steps: str) -> str:
    """Build a chain of CTEs that applies `steps` in order to the rows of `source`."""
    cte_bodies = [
        source,
        *(re.sub(r"\bgiven\b", f"step_{n}", step) for n, step in enumerate(steps)),
    ]
    ctes = ", ".join(
        f"step_{n} AS MATERIALIZED ({body})" for n, body in enumerate(cte_bodies)
    )
    return f"WITH {ctes} SELECT * FROM step_{len(steps)}"


_CITY, _NEIGHBORHOOD, _CURRENCY = map(name_key, ("city", "neighborhood", "currency"))

RAW = "SELECT * RENAME (district AS city, surface_m2 AS area_m2) FROM raw_listings"

_FOLD = "'áéíóúÁÉÍÓÚ' || chr(160), 'aeiouaeiou '"
NORMALIZE = f"""
SELECT * REPLACE (
    translate(title, {_FOLD}) AS title,
    trim(translate(city, {_FOLD}), ' ') AS city,
    trim(translate(neighborhood, {_FOLD}), ' ') AS neighborhood
) FROM given
"""

RULE_MATCHES = f"""
regexp_full_match(
    {_CITY}, '(?s)' || replace(regexp_escape({name_key("city_pattern")}), '\\%', '.*')
) AND (neighborhood_is IS NULL OR {name_key("neighborhood_is")} = {_NEIGHBORHOOD})
"""
RULE_RESULT = """
CASE rule_kind WHEN 'set' THEN rule_text WHEN 'old_city' THEN city ELSE regexp_replace(
    if(sets_column = 'city', city, neighborhood), regexp_escape(coalesce(rule_text, '')), '', 'gi'
) END
"""


def _place_rule_sql(column: str) -> str:
    return f"""coalesce((
        SELECT arg_min([{RULE_RESULT}], rule_no) FROM place_rules
        WHERE sets_column = '{column}' AND {RULE_MATCHES}
    ), [{column}])[1] AS {column}"""


STANDARDIZE = f"SELECT * REPLACE ({_place_rule_sql('city')}, {_place_rule_sql('neighborhood')}) FROM given"

_OUTLIER_STEPS = {
    "missing_price": "SELECT * FROM given WHERE price IS NOT NULL",
    "relabel_currency": f"""
        SELECT * REPLACE (CASE
            WHEN {_CURRENCY} = 'usd'
                AND price > if(contains(lower(title), 'alquiler'), 65000, 390000)
            THEN '$' ELSE currency
        END AS currency) FROM given
    """,
    "price_outlier": f"""
        SELECT * FROM given WHERE price <= 30000 OR {_CURRENCY} IS DISTINCT FROM 'usd'
    """,
    "known_error": "SELECT * REPLACE (if(id = 14122968, NULL, expenses) AS expenses) FROM given",
    "small_area": "SELECT * REPLACE (if(area_m2 < 14, NULL, area_m2) AS area_m2) FROM given",
}
FIX = tuple(_OUTLIER_STEPS.values())

_DEDUP = f"""
SELECT * FROM given QUALIFY row_number() OVER (
    PARTITION BY {name_key("title")}, {name_key("address")}, {_CITY}, bedrooms
    ORDER BY id NULLS FIRST, link NULLS FIRST, address NULLS FIRST, title NULLS FIRST,
        city NULLS FIRST, neighborhood NULLS FIRST, price NULLS FIRST, currency NULLS FIRST,
        expenses NULLS FIRST, area_m2 NULLS FIRST, rooms NULLS FIRST
) = 1
"""


def _impute_by_location_sql(column: str) -> str:
    neighborhood_median, city_median = (
        f"{exact_median(column)} OVER (PARTITION BY {keys})"
        for keys in (f"{_CITY}, {_NEIGHBORHOOD}", _CITY)
    )
    fill_value = f"if(city IS NULL, NULL, round(coalesce({neighborhood_median}, {city_median}), 2))"
    return f"coalesce({column}, CAST({fill_value} AS DECIMAL(18, 2))) AS {column}"


def _impute_by_size_sql(column: str) -> str:
    fill_value = f"trunc(median({column}) OVER (PARTITION BY round(area_m2, -1)))"
    return f"coalesce({column}, CAST(if(area_m2 IS NULL, NULL, {fill_value}) AS INTEGER)) AS {column}"


_BY_LOCATION = f"""
SELECT * REPLACE ({_impute_by_location_sql("area_m2")}, {_impute_by_location_sql("expenses")}) FROM given
"""
_BY_SIZE = f"""
SELECT * REPLACE ({_impute_by_size_sql("rooms")}, {_impute_by_size_sql("bedrooms")}) FROM given
"""

CONVERT = f"""
SELECT * REPLACE (
    if({_CURRENCY} = '$', {pesos_to_dollars("price", "1410", 0)}, price) AS price,
    if({_CURRENCY} IN ('$', 'usd'), 'USD', currency) AS currency,
    {pesos_to_dollars("expenses", "1410", 2)} AS expenses
) FROM given
"""

CLASSIFY = f"""
SELECT
    * REPLACE (coalesce((
        SELECT arg_min(a.neighborhood, rule_no) FROM address_rules a
        WHERE {_CITY} = 'capital federal' AND {name_key("l.neighborhood")} = 'centro'
            AND contains(lower(address), lower(address_text))
    ), neighborhood) AS neighborhood),
    if({_CITY} = 'capital federal', 'Capital Federal', 'Gran Buenos Aires') AS state,
    (
        SELECT arg_min(c.comuna, rule_no) FROM comuna_rules c
        WHERE {_CITY} = 'capital federal'
            AND {name_key("c.neighborhood")} = {name_key("l.neighborhood")}
    ) AS comuna
FROM given l
"""

_STEPS = {
    "normalize_text": NORMALIZE,
    "standardize_places": STANDARDIZE,
    **_OUTLIER_STEPS,
    "dedup_listings": _DEDUP,
    "impute_by_location": _BY_LOCATION,
    "impute_by_area_bin": _BY_SIZE,
    "convert_to_usd": CONVERT,
    "classify_places": CLASSIFY,
}

NORMALIZE_TEXT = chain_steps(RAW, NORMALIZE)
STANDARDIZE_PLACES = chain_steps(RAW, STANDARDIZE)
FIX_OUTLIERS = chain_steps(RAW, *FIX)
DEDUP_LISTINGS = chain_steps(RAW, _DEDUP)
IMPUTE_BY_LOCATION = chain_steps(RAW, _BY_LOCATION)
IMPUTE_BY_AREA_BIN = chain_steps(RAW, _BY_SIZE)
CONVERT_TO_USD = chain_steps(RAW, CONVERT)
CLASSIFY_PLACES = chain_steps(RAW, CLASSIFY)
COMPLETE_LISTINGS = chain_steps(
    RAW, NORMALIZE, STANDARDIZE, *FIX, _DEDUP, _BY_LOCATION, _BY_SIZE
)
CLEAN_LISTINGS = chain_steps(RAW, *_STEPS.values())

LOCATION_MEDIANS = f"""
SELECT DISTINCT city, neighborhood,
    median(area) OVER place AS area_median, median(fees) OVER place AS expenses_median,
    median(area) OVER whole AS city_area_median, median(fees) OVER whole AS city_expenses_median
FROM (
    SELECT {name_key("district")} AS city, {_NEIGHBORHOOD} AS neighborhood,
        CAST(surface_m2 AS DOUBLE) AS area, CAST(expenses AS DOUBLE) AS fees
    FROM raw_listings
)
WINDOW place AS (PARTITION BY city, neighborhood), whole AS (PARTITION BY city)
"""

AREA_BIN_MEDIANS = """
SELECT CAST(round(surface_m2, -1) AS BIGINT) AS area_bin, count(*) AS listings,
    median(rooms) AS rooms_median, median(bedrooms) AS bedrooms_median
FROM raw_listings WHERE surface_m2 IS NOT NULL GROUP BY ALL
"""

_COLUMNS = ", ".join(LISTING.names)

PREVIEW_LISTINGS = f"""
SELECT CAST(row_number() OVER (ORDER BY {_COLUMNS}, state, comuna) AS INTEGER) AS row_no, *
FROM published_listings QUALIFY row_no <= 100
"""


def _audit_step_sql(step_no: int, name: str) -> str:
    row_json = f"CAST(to_json(struct_pack({_COLUMNS})) AS VARCHAR)"
    snapshot_sql = f"SELECT *, {row_json} AS was FROM given"
    audit_sql = f"""
        SELECT {step_no} AS step_no, '{name}' AS step_name,
            (SELECT count(*) FROM step_{step_no}) AS rows_in,
            (SELECT count(*) FROM step_{step_no}) - count(*) AS rows_dropped,
            count(*) FILTER (was <> {row_json}) AS rows_changed
        FROM given
    """
    previous_steps = list(_STEPS.values())[: step_no - 1]
    return (
        f"({chain_steps(RAW, *previous_steps, snapshot_sql, _STEPS[name], audit_sql)})"
    )


CLEANING_AUDIT = " UNION ALL ".join(
    _audit_step_sql(*step) for step in enumerate(_STEPS, 1)
)
