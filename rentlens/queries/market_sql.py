"""The market queries in plain DuckDB SQL."""

from rentlens.queries.cleaning_sql import (
    CLEAN_LISTINGS,
    COMPLETE_LISTINGS,
    pesos_to_dollars,
    exact_median,
    name_key,
    rounded_quotient,
)

# The published table with normalized place names and the derived columns shared by the queries.
LISTINGS = f"""(
    SELECT * REPLACE ({name_key("city")} AS city, {name_key("neighborhood")} AS neighborhood),
        {name_key("if(state = 'Capital Federal', comuna, city)")} AS unit,
        CAST(area_m2 AS DOUBLE) AS x, CAST(price AS DOUBLE) AS y,
        if(area_m2 > 0, y / x, NULL) AS per_m2,
        CAST(if(area_m2 > 0, {rounded_quotient("price", "area_m2", 2)}, NULL) AS DECIMAL(20, 2))
            AS price_per_m2
    FROM published_listings
)"""

_MEDIANS = """
    median(y) AS median_price, median(x) AS median_area_m2, median(per_m2) AS median_price_per_m2
"""
_SHARE = (
    "count(*) / nullif((SELECT count(*) FROM published_listings), 0) AS listing_share"
)
LINE = """
    if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
    if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept
"""
CORRELATION = """
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1, corr(y, x), NULL)
        AS r
"""
_STATE_MEDIANS = """
    median(per_m2) FILTER (state = 'Capital Federal') AS capital_median,
    median(per_m2) FILTER (state = 'Gran Buenos Aires') AS suburbs_median
"""

REGION_PRICE_PER_M2 = f"""
SELECT state, count(*) AS listings, median(price / area_m2) AS median_price_per_m2
FROM ({CLEAN_LISTINGS}) GROUP BY state
"""

_POINT = "CAST(area_m2 AS DOUBLE) AS x, CAST(price AS DOUBLE) AS y, y / x AS per_m2"

EXCHANGE_RATE_SENSITIVITY = f"""
WITH scenarios AS (
    SELECT
        if({name_key("city")} = 'capital federal', 'Capital Federal', 'Gran Buenos Aires') AS state,
        price, currency, area_m2, unnest(['fixed', 'lowest', 'highest']) AS scenario,
        unnest((
            SELECT [1410, min(ars_per_usd), max(ars_per_usd)]
            FROM exchange_rates WHERE ars_per_usd > 0
        )) AS rate
    FROM ({COMPLETE_LISTINGS})
), converted AS (
    SELECT * REPLACE (
        if({name_key("currency")} = '$', {pesos_to_dollars("price", "rate", 0)}, price) AS price
    )
    FROM scenarios WHERE rate IS NOT NULL
)
SELECT scenario, rate AS ars_per_usd, state, count(*) AS listings, {_MEDIANS}
FROM (SELECT *, {_POINT} FROM converted) GROUP BY ALL
"""

_MARKED = (
    "(SELECT *, if(surface_m2 >= 14, 'stated', 'unstated') AS origin FROM raw_listings)"
)

IMPUTATION_IMPACT = f"""
SELECT state, coalesce(origin, 'all') AS area_source, count(*) AS listings,
    {_MEDIANS}, {CORRELATION}
FROM (SELECT *, {_POINT} FROM ({CLEAN_LISTINGS.replace("raw_listings", _MARKED)}))
GROUP BY state, ROLLUP (origin)
"""

MARKET_KPIS = f"SELECT count(*) AS listings, {_MEDIANS} FROM {LISTINGS}"

MARKET_DASHBOARD = f"""
SELECT CASE WHEN grouping(state) = 1 THEN 'all' WHEN grouping(unit) = 1 THEN 'state' ELSE 'unit' END
        AS geo_level,
    state, unit, count(*) AS listings, {_SHARE}, {_MEDIANS}, {LINE}, {CORRELATION}, r * r AS r2
FROM {LISTINGS} GROUP BY ROLLUP (state, unit)
"""

REGION_PREMIUM = f"""
SELECT {_STATE_MEDIANS}, capital_median / nullif(suburbs_median, 0) - 1 AS premium FROM {LISTINGS}
"""

SIZE_ADJUSTED_PREMIUM = f"""
WITH bins AS (
    SELECT CAST(round(area_m2, -1) AS BIGINT) AS area_bin,
        count(*) FILTER (state = 'Capital Federal') AS capital_listings,
        count(*) FILTER (state = 'Gran Buenos Aires') AS suburbs_listings,
        {_STATE_MEDIANS}, capital_median / nullif(suburbs_median, 0) AS price_ratio
    FROM {LISTINGS} WHERE area_m2 > 0 GROUP BY area_bin
    HAVING capital_listings > 0 AND suburbs_listings > 0
)
SELECT *, (
    SELECT sum(price_ratio * (capital_listings + suburbs_listings))
        / sum(capital_listings + suburbs_listings) - 1
    FROM bins WHERE price_ratio IS NOT NULL
) AS adjusted_premium
FROM bins
"""

GEO_UNIT_STATS = f"""
SELECT state, unit, count(*) AS listings, {_SHARE}, median(per_m2) AS median_price_per_m2
FROM {LISTINGS} GROUP BY state, unit
"""

KPI_CUBE = f"""
SELECT grouping(state) = 0 AS by_state, grouping(rooms) = 0 AS by_rooms,
    grouping(bedrooms) = 0 AS by_bedrooms, state, rooms, bedrooms, count(*) AS listings,
    {_MEDIANS}, {CORRELATION}, r * r AS r2
FROM {LISTINGS} GROUP BY CUBE (state, rooms, bedrooms)
"""

RENT_DISTRIBUTION = f"""
SELECT state, unit, rooms, cost_kind, count(*) AS listings,
    quantile_cont(amount, 0.1) AS p10, quantile_cont(amount, 0.25) AS p25,
    quantile_cont(amount, 0.5) AS p50, quantile_cont(amount, 0.75) AS p75,
    quantile_cont(amount, 0.9) AS p90
FROM (
    SELECT state, unit, rooms, y AS rent, y + CAST(expenses AS DOUBLE) AS total FROM {LISTINGS}
) UNPIVOT (amount FOR cost_kind IN (rent, total))
GROUP BY ALL
"""

NEIGHBORHOOD_RANKING = f"""
WITH used AS (
    SELECT *, median(per_m2) OVER (PARTITION BY state, city) AS city_median
    FROM {LISTINGS} WHERE city IS NOT NULL AND area_m2 > 0
), places AS (
    SELECT state, city, neighborhood, count(*) AS listings, median(per_m2) AS median_price_per_m2,
        median(per_m2) / nullif(max(city_median), 0) AS city_ratio
    FROM used WHERE neighborhood <> '' GROUP BY ALL HAVING count(*) >= 10
)
SELECT *, CAST(
    rank() OVER (PARTITION BY state ORDER BY round(median_price_per_m2, 6) DESC) AS INTEGER
) AS state_rank
FROM places
"""

PRICE_SIZE_REGRESSION = f"""
SELECT state, count(x) AS pairs, {LINE}, {CORRELATION}, r * r AS r2
FROM {LISTINGS} GROUP BY ROLLUP (state)
"""

REGRESSION_POINTS = f"""
SELECT id, state, area_m2, price, intercept + slope * area_m2 AS fitted_price
FROM published_listings JOIN ({PRICE_SIZE_REGRESSION}) USING (state) WHERE area_m2 IS NOT NULL
"""

SCATTER_DENSITY = """
SELECT *, listings / sum(listings) OVER (PARTITION BY state) AS state_share
FROM (
    SELECT state, 10 * CAST(floor(CAST(area_m2 AS DECIMAL(30, 2)) * 0.1) AS BIGINT) AS area_from,
        50 * CAST(floor(CAST(price AS DECIMAL(30, 2)) * 0.02) AS BIGINT) AS price_from,
        count(*) AS listings
    FROM published_listings WHERE area_m2 IS NOT NULL GROUP BY ALL
)
"""

BEST_VALUE_LISTINGS = f"""
WITH used AS (
    SELECT *, {exact_median("price_per_m2")} OVER (PARTITION BY city, neighborhood, rooms) AS middle
    FROM {LISTINGS}
    WHERE id IS NOT NULL AND city IS NOT NULL AND neighborhood IS NOT NULL AND rooms IS NOT NULL
        AND area_m2 > 0
), ads AS (
    SELECT city, neighborhood, rooms, id, middle, min(price_per_m2) AS lowest
    FROM used WHERE price_per_m2 >= middle * 0.5 GROUP BY ALL
)
SELECT city, neighborhood, rooms,
    CAST(row_number() OVER (PARTITION BY city, neighborhood, rooms ORDER BY lowest, id) AS INTEGER)
        AS value_rank,
    id, lowest AS price_per_m2, CAST(middle AS DOUBLE) AS group_median
FROM ads QUALIFY value_rank <= 5
"""

LISTING_PERCENTILES = f"""
SELECT id, city, price_per_m2,
    CASE WHEN city IS NOT NULL THEN
        (rank() OVER (PARTITION BY city ORDER BY price_per_m2) - 1)
            / count(*) OVER (PARTITION BY city)
    END AS cheaper_in_city,
    (rank() OVER (ORDER BY price_per_m2) - 1) / count(*) OVER () AS cheaper_in_market
FROM {LISTINGS} WHERE area_m2 > 0
"""

COMPARABLE_RENTS = f"""
WITH used AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no, CAST(area_m2 AS DECIMAL(30, 2)) AS area
    FROM {LISTINGS}
    WHERE city IS NOT NULL AND neighborhood IS NOT NULL AND rooms IS NOT NULL AND area_m2 > 0
)
SELECT a.id, a.area_m2, a.price, count(b.row_no) AS comparables, avg(b.price) AS comparable_price
FROM used a LEFT JOIN used b
    ON a.city = b.city AND a.neighborhood = b.neighborhood AND a.rooms = b.rooms
    AND a.row_no <> b.row_no AND b.area BETWEEN 0.9 * a.area AND 1.1 * a.area
GROUP BY a.row_no, a.id, a.area_m2, a.price
"""

PRICE_SIZE_FRONTIER = f"""
WITH offers AS (
    SELECT state, unit, price, area_m2, count(*) AS listings, min(id) AS example_id
    FROM {LISTINGS} WHERE area_m2 IS NOT NULL AND price >= 100 GROUP BY ALL
)
SELECT * FROM offers a WHERE NOT EXISTS (
    SELECT 1 FROM offers b
    WHERE b.state = a.state AND b.unit IS NOT DISTINCT FROM a.unit
        AND b.price <= a.price AND b.area_m2 >= a.area_m2
        AND (b.price <> a.price OR b.area_m2 <> a.area_m2)
)
"""

BUDGET_REACH = f"""
SELECT state, unit, budget, count(*) FILTER (fits) AS affordable,
    count(*) FILTER (fits) / count(*) AS affordable_share, median(x) FILTER (fits) AS median_area_m2
FROM (
    SELECT *, CAST(price AS DECIMAL(30, 2)) + coalesce(expenses, 0) <= budget AS fits
    FROM (SELECT *, unnest([300, 500, 750, 1000, 1500]) AS budget FROM {LISTINGS})
)
GROUP BY ALL
"""

TITLE_TERM_PREMIUMS = rf"""
WITH used AS (
    SELECT title, per_m2 / median(per_m2) OVER (PARTITION BY city, neighborhood) AS relative_price
    FROM {LISTINGS} WHERE area_m2 > 0 AND price > 0
), terms AS (
    SELECT relative_price, unnest(list_distinct(regexp_extract_all(lower(title), '\pL+'))) AS term
    FROM used
)
SELECT term, count(*) AS listings, median(relative_price) AS median_relative_price
FROM terms WHERE length(term) >= 4 GROUP BY term HAVING count(*) >= 20
"""
