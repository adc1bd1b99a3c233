"""DuckDB equivalents of the queries in `releases` that can be expressed in SQL."""

from rentlens.queries.cleaning_sql import CLEAN_LISTINGS, name_key
from rentlens.queries.snapshots_sql import RAW_COLUMNS

VERIFY_CLEAN_TABLE = f"""
WITH judged AS (
    SELECT id,
        {name_key("l.currency")} IS DISTINCT FROM 'usd' AS currency,
        coalesce(l.price > 30000, false) AS price,
        coalesce(area_m2 < 14, false) AS area,
        area_m2 IS NULL OR expenses IS NULL OR rooms IS NULL OR bedrooms IS NULL AS gaps,
        {name_key("l.state")} IS DISTINCT FROM
            if({name_key("city")} = 'capital federal', 'capital federal', 'gran buenos aires')
            AS state,
        {name_key("l.comuna")} IS DISTINCT FROM (
            SELECT {name_key("arg_min(c.comuna, rule_no)")} FROM comuna_rules c
            WHERE {name_key("city")} = 'capital federal'
                AND {name_key("c.neighborhood")} = {name_key("l.neighborhood")}
        ) AS comuna,
        1 < count(*) OVER (
            PARTITION BY {name_key("title")}, {name_key("address")}, {name_key("city")}, bedrooms
        ) AS duplicate
    FROM published_listings l
), checked AS (
    SELECT *, currency OR price OR area OR gaps OR state OR comuna OR duplicate AS "any" FROM judged
)
SELECT check_name, count(failed) AS rows_checked, count(*) FILTER (failed) AS rows_failed,
    min(id) FILTER (failed) AS example_id
FROM unnest(['currency', 'price', 'area', 'gaps', 'state', 'comuna', 'duplicate', 'any'])
    AS checks(check_name)
LEFT JOIN (UNPIVOT checked ON COLUMNS(* EXCLUDE id) INTO NAME check_name VALUE failed)
    USING (check_name)
GROUP BY check_name
"""

MARKET_DRIFT_GATE = f"""
WITH located AS MATERIALIZED (
    SELECT *, {name_key("if(state = 'Capital Federal', comuna, city)")} AS unit FROM (
        SELECT *, true AS is_old FROM published_listings
        UNION ALL BY NAME SELECT *, false AS is_old FROM ({CLEAN_LISTINGS})
    )
), amounts AS (
    SELECT geo_level, if(geo_level = 'all', NULL, state) AS state,
        if(geo_level = 'unit', unit, NULL) AS unit, is_old,
        unnest(['price', 'area_m2', 'expenses']) AS field_name,
        unnest([price, area_m2, expenses]) AS amount
    FROM located, unnest(['all', 'state', 'unit']) AS levels(geo_level)
), running AS (
    SELECT *, count(amount) FILTER (is_old) OVER whole AS old_values,
        count(amount) FILTER (NOT is_old) OVER whole AS new_values,
        count(amount) FILTER (is_old) OVER (whole ORDER BY amount) AS old_below,
        count(amount) FILTER (NOT is_old) OVER (whole ORDER BY amount) AS new_below
    FROM amounts WINDOW whole AS (PARTITION BY geo_level, state, unit, field_name)
), compared AS (
    SELECT geo_level, state, unit, field_name, old_values, new_values,
        max(abs(old_below * new_values - new_below * old_values))
            / nullif(old_values * new_values, 0) AS distance
    FROM running GROUP BY geo_level, state, unit, field_name, old_values, new_values
    UNION ALL
    SELECT 'all', NULL, NULL, unnest(['price', 'area_m2', 'expenses']), 0, 0, NULL
    WHERE NOT EXISTS (FROM located)
)
SELECT *, count(*) FILTER (geo_level = 'all' AND distance <= 0.1) OVER () = 3 AS released
FROM compared
"""

COMPACT_SNAPSHOTS = """
SELECT * FROM snapshot_rows
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY region, fecha_scrape)
"""

_MONTH = "date_trunc('month', fecha_scrape)::DATE"
_ROWS_OF_MONTH = f"""(
    SELECT {RAW_COLUMNS} FROM snapshot_rows
    WHERE {_MONTH} = month_start AND (is_final OR loaded_at < TIMESTAMP '2025-11-03')
)"""

BACKFILL_MARKET_HISTORY = f"""
SELECT month_start, state,
    count(*) FILTER (is_final) AS listings,
    median(price::DOUBLE) FILTER (is_final) AS median_price,
    median(area_m2::DOUBLE) FILTER (is_final) AS median_area_m2,
    median(price::DOUBLE / area_m2::DOUBLE) FILTER (is_final) AS median_price_per_m2,
    count(*) FILTER (NOT is_final) AS listings_before,
    median(price::DOUBLE) FILTER (NOT is_final) AS median_price_before
FROM (SELECT DISTINCT {_MONTH} AS month_start FROM snapshot_rows),
    (VALUES (false), (true)) updates(is_final),
    LATERAL ({CLEAN_LISTINGS.replace("raw_listings", _ROWS_OF_MONTH)})
GROUP BY month_start, state HAVING listings > 0
"""
