"""The data quality and rule audit queries in plain DuckDB SQL."""

from rentlens import schemas
from rentlens.queries.cleaning_sql import (
    CLASSIFY,
    NORMALIZE,
    NORMALIZE_TEXT,
    RAW,
    RULE_MATCHES,
    RULE_RESULT,
    STANDARDIZE,
    chain_steps,
    exact_median,
    name_key,
)

_CITY = name_key("city")
_NEIGHBORHOOD = name_key("neighborhood")
_DUPLICATE_KEY = f"""
    {name_key("title")} AS title, {name_key("address")} AS address, {name_key("district")} AS city,
    bedrooms
"""
_BLOCK = """
    nullif(lower(trim(regexp_extract(address, '^[^0-9]*'), ' ')), '') AS street,
    TRY_CAST(regexp_extract(address, '[0-9]+') AS HUGEINT) // 100 AS hundreds
"""


def _profile_column_sql(name: str, is_text: bool) -> str:
    text_expr, numeric_expr = (
        (name, "NULL") if is_text else ("CAST(NULL AS VARCHAR)", name)
    )
    return f"""
        SELECT '{name}' AS column_name, count(*) AS row_count,
            count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
            (
                SELECT coalesce(max(n), 0)
                FROM (SELECT count({name}) AS n FROM raw_listings GROUP BY {name})
            ) AS top_count,
            if({is_text}, count(*) FILTER ({text_expr} = ''), NULL) AS empty_count,
            CAST(max(length({text_expr})) AS INTEGER) AS max_length,
            CAST(min({numeric_expr}) AS DECIMAL(21, 2)) AS min_value,
            CAST(max({numeric_expr}) AS DECIMAL(21, 2)) AS max_value
        FROM raw_listings
    """


RAW_PROFILE = " UNION ALL ".join(
    _profile_column_sql(field.name, field.dataType == schemas.TEXT)
    for field in schemas.RAW_LISTINGS
)

DUPLICATE_GROUPS = f"""
SELECT {_DUPLICATE_KEY}, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
    count(DISTINCT price) AS distinct_prices, count(DISTINCT surface_m2) AS distinct_areas,
    if(count(id) = count(*), min(id), NULL) AS kept_id
FROM raw_listings GROUP BY ALL HAVING count(*) >= 2
"""

IMPUTATION_BACKTEST = f"""
WITH known AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, {name_key("district")} AS city,
        {_NEIGHBORHOOD} AS neighborhood, field_name, amount
    FROM raw_listings UNPIVOT (amount FOR field_name IN (surface_m2, expenses))
    WHERE district IS NOT NULL
), sized AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY city, neighborhood, field_name) = 1 AS alone FROM known
), errors AS (
    SELECT t.city, t.field_name, CAST(abs(t.amount - {exact_median("o.amount")}) AS DOUBLE) AS miss
    FROM sized t JOIN known o ON o.city = t.city AND o.field_name = t.field_name
        AND o.row_no <> t.row_no AND (t.alone OR o.neighborhood IS NOT DISTINCT FROM t.neighborhood)
    GROUP BY t.row_no, t.city, t.field_name, t.amount
)
SELECT city, field_name, count(*) AS tested, avg(miss) AS mean_abs_error,
    median(miss) AS median_abs_error
FROM errors GROUP BY ALL
"""

SUSPECT_VALUES = f"""
WITH known AS (
    SELECT id, {_CITY} AS city, {_NEIGHBORHOOD} AS neighborhood, field_name, field_value
    FROM published_listings UNPIVOT (field_value FOR field_name IN (price, expenses, area_m2))
), centred AS (
    SELECT *, {exact_median("field_value")} OVER peers AS middle, count(*) OVER peers AS peer_count
    FROM known WINDOW peers AS (PARTITION BY city, neighborhood, field_name)
), spread AS (
    SELECT *, {exact_median("abs(field_value - middle)")}
        OVER (PARTITION BY city, neighborhood, field_name) AS deviation
    FROM centred WHERE peer_count >= 20
)
SELECT id, city, neighborhood, field_name, field_value,
    CAST(middle AS DOUBLE) AS group_median, CAST(deviation AS DOUBLE) AS group_mad
FROM spread WHERE deviation > 0 AND abs(field_value - middle) > 10 * deviation
"""

UNMAPPED_PLACES = f"""
SELECT if(state = 'Capital Federal', 'no_comuna', 'unknown_city') AS problem,
    {_CITY} AS city, {_NEIGHBORHOOD} AS neighborhood, count(*) AS listings
FROM ({chain_steps(RAW, NORMALIZE, STANDARDIZE, CLASSIFY)}) l
WHERE if(state = 'Capital Federal', comuna IS NULL, NOT EXISTS (
    SELECT 1 FROM place_rules
    WHERE sets_column = 'city' AND rule_kind = 'set'
        AND {name_key("rule_text")} = {name_key("l.city")}
))
GROUP BY ALL
"""

PLACE_RULE_HITS = f"""
WITH listings AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM ({NORMALIZE_TEXT})),
hits AS (
    SELECT rule_no, rule_no = min(rule_no) OVER (PARTITION BY row_no, sets_column) AS wins,
        {RULE_RESULT} IS DISTINCT FROM if(sets_column = 'city', city, neighborhood) AS differs
    FROM listings JOIN place_rules ON {RULE_MATCHES}
)
SELECT rule_no, count(wins) AS rows_matched, count(*) FILTER (wins) AS rows_decided,
    count(*) FILTER (wins AND differs) AS rows_changed
FROM place_rules LEFT JOIN hits USING (rule_no) GROUP BY ALL
"""

NEIGHBORHOOD_BY_BLOCK = f"""
WITH capital AS (
    SELECT id, address, {_BLOCK}, nullif(nullif({_NEIGHBORHOOD}, ''), 'centro') AS named
    FROM published_listings WHERE state = 'Capital Federal'
), ballots AS (
    SELECT street, hundreds, named AS suggested, count(*) AS votes
    FROM capital WHERE named IS NOT NULL GROUP BY ALL
), winners AS (
    SELECT *, sum(votes) OVER (PARTITION BY street, hundreds) AS turnout FROM ballots
    QUALIFY row_number() OVER (PARTITION BY street, hundreds ORDER BY votes DESC, suggested) = 1
)
SELECT id, address, suggested, coalesce(votes, 0) AS votes,
    CAST(coalesce(turnout, 0) AS BIGINT) AS block_votes
FROM capital LEFT JOIN winners USING (street, hundreds) WHERE named IS NULL
"""

RESOLVE_PLACE_TREE = f"""
WITH RECURSIVE pairs AS (
    SELECT nullif(lower(city), '') AS larger, nullif(lower(neighborhood), '') AS smaller
    FROM ({NORMALIZE_TEXT})
), parents AS (
    SELECT smaller AS place, larger AS parent_place FROM pairs WHERE smaller <> larger
    GROUP BY smaller, larger
    QUALIFY row_number() OVER (PARTITION BY smaller ORDER BY count(*) DESC, larger) = 1
), places AS (
    SELECT place, parent_place
    FROM (SELECT larger AS place FROM pairs UNION SELECT smaller FROM pairs)
    LEFT JOIN parents USING (place) WHERE place IS NOT NULL
), rooted AS (
    SELECT place, place AS root_place, 0 AS depth FROM places WHERE parent_place IS NULL
    UNION ALL
    SELECT p.place, root_place, depth + 1 FROM places p JOIN rooted r ON p.parent_place = r.place
)
SELECT * FROM places LEFT JOIN rooted USING (place)
"""

REPOST_CLUSTERS = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT id AS a, min(id) OVER (PARTITION BY title, address, city, bedrooms) AS b
    FROM (SELECT id, {_DUPLICATE_KEY} FROM raw_listings)
    WHERE id IS NOT NULL AND title IS NOT NULL AND regexp_matches(address, '[0-9]')
), reached AS (
    SELECT id, id AS origin FROM raw_listings WHERE id IS NOT NULL
    UNION
    SELECT b, origin
    FROM reached JOIN (SELECT a, b FROM links UNION SELECT b, a FROM links) ON id = a
    WHERE origin < b
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT id, min(origin) AS cluster_id FROM reached GROUP BY id)
"""

NEAR_DUPLICATE_PAIRS = rf"""
WITH ads AS (
    SELECT id, {_CITY} AS city, bedrooms, {_BLOCK},
        list_distinct(regexp_extract_all(lower(title), '[\pL0-9]+')) AS words
    FROM published_listings
), pairs AS (
    SELECT a.id AS id_a, b.id AS id_b, len(list_intersect(a.words, b.words)) AS shared,
        len(list_distinct(a.words || b.words)) AS either
    FROM ads a JOIN ads b ON a.city = b.city AND a.street = b.street AND a.hundreds = b.hundreds
        AND a.bedrooms IS NOT DISTINCT FROM b.bedrooms AND a.id < b.id
)
SELECT id_a, id_b, max(shared / either) AS similarity
FROM pairs WHERE shared > 0 AND 5 * shared >= 4 * either GROUP BY ALL
"""
