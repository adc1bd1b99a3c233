"""DuckDB equivalents of the snapshot queries."""

from rentlens.queries.cleaning_sql import pesos_to_dollars, name_key

_WEEK = "CAST(date_trunc('week', fecha_scrape) AS DATE)"

RAW_COLUMNS = """
    CAST(CASE WHEN regexp_full_match(id, '[0-9]{1,18}') THEN id END AS BIGINT) AS id,
    link, direccion AS address, titulo AS title,
    if(barrio IS NOT NULL AND sub_barrio IS NULL, 'Capital Federal', barrio) AS district,
    coalesce(sub_barrio, barrio) AS neighborhood,
    TRY_CAST(precio AS DECIMAL(18, 2)) AS price, moneda AS currency,
    TRY_CAST(expensas AS DECIMAL(18, 2)) AS expenses,
    TRY_CAST(CAST(superficie AS VARCHAR) AS DECIMAL(18, 2)) AS surface_m2,
    TRY_CAST(dormitorios AS INTEGER) AS bedrooms, TRY_CAST(ambientes AS INTEGER) AS rooms
"""

LOAD_RAW_TABLE = f"SELECT {RAW_COLUMNS} FROM snapshot_rows"

WRITE_SNAPSHOTS = """
SELECT * EXCLUDE (loaded_at) REPLACE (
    nullif(id, '') AS id, nullif(link, '') AS link, nullif(direccion, '') AS direccion,
    nullif(titulo, '') AS titulo, nullif(barrio, '') AS barrio,
    nullif(sub_barrio, '') AS sub_barrio, nullif(moneda, '') AS moneda, nullif(region, '') AS region
) FROM snapshot_rows
"""

UPSERT_CURRENT_LISTINGS = """
SELECT id, min(fecha_scrape) OVER (PARTITION BY id) AS first_seen, fecha_scrape AS last_seen,
    precio, moneda, expensas, titulo, region
FROM snapshot_rows WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY fecha_scrape DESC, precio DESC NULLS LAST, moneda DESC NULLS LAST,
        expensas DESC NULLS LAST, titulo DESC NULLS LAST, region DESC
) = 1
"""

SNAPSHOT_COUNTS = """
SELECT region, fecha_scrape, count(*) AS listings, count(DISTINCT id) AS distinct_ids,
    count(precio) AS priced, count(DISTINCT loaded_at) AS loads
FROM snapshot_rows GROUP BY ALL
"""

# Deduplicate priced rows by listing and scrape time, then add the previous price and currency.
PRICE_STEPS = """
SELECT *, row_number() OVER ad = 1 AS is_first,
    lag(precio) OVER ad AS old_precio, lag(moneda) OVER ad AS old_moneda
FROM (
    SELECT id, fecha_scrape, precio, moneda FROM snapshot_rows
    WHERE id IS NOT NULL AND precio IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, fecha_scrape ORDER BY precio DESC, moneda DESC NULLS LAST
    ) = 1
)
WINDOW ad AS (PARTITION BY id ORDER BY fecha_scrape)
"""

PRICE_HISTORY = f"""
WITH numbered AS (
    SELECT *, CAST(
        count(*) FILTER (is_first OR precio <> old_precio OR moneda IS DISTINCT FROM old_moneda)
        OVER (PARTITION BY id ORDER BY fecha_scrape) AS INTEGER
    ) AS version_no
    FROM ({PRICE_STEPS})
)
SELECT id, version_no, precio, moneda, min(fecha_scrape) AS valid_from,
    lead(min(fecha_scrape)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
    count(*) AS sightings
FROM numbered GROUP BY id, version_no, precio, moneda
"""

TIME_ON_MARKET = """
WITH gaps AS (
    SELECT *, lag(fecha_scrape) OVER (PARTITION BY id ORDER BY fecha_scrape) AS previous
    FROM (SELECT DISTINCT id, fecha_scrape FROM snapshot_rows WHERE id IS NOT NULL)
), spells AS (
    SELECT *, count(*) FILTER (previous IS NULL OR fecha_scrape > previous + INTERVAL 336 HOURS)
        OVER (PARTITION BY id ORDER BY fecha_scrape) AS spell
    FROM gaps
)
SELECT id, CAST(spell AS INTEGER) AS spell_no, min(fecha_scrape) AS first_seen,
    max(fecha_scrape) AS last_seen, count(*) AS sightings,
    CAST(CAST(last_seen AS DATE) - CAST(first_seen AS DATE) AS INTEGER) AS days_listed,
    last_seen + INTERVAL 336 HOURS >= (SELECT max(fecha_scrape) FROM snapshot_rows) AS still_open
FROM spells GROUP BY id, spell
"""

LISTING_SURVIVAL = f"""
WITH horizon AS (
    SELECT CAST(max(fecha_scrape) AS DATE) - 15 AS last_day FROM snapshot_rows
), spells AS MATERIALIZED (
    SELECT CAST(least(last_seen::DATE, last_day) - first_seen::DATE AS INTEGER) AS days_listed,
        last_seen::DATE > last_day AS still_open
    FROM ({TIME_ON_MARKET}), horizon WHERE first_seen::DATE <= last_day
), days AS (
    SELECT days_listed, count(*) FILTER (NOT still_open) AS ended,
        count(*) FILTER (still_open) AS still_open,
        (SELECT count(*) FROM spells longer WHERE longer.days_listed >= s.days_listed) AS at_risk
    FROM spells s GROUP BY days_listed
)
SELECT *, product(1 - ended / at_risk) OVER (ORDER BY days_listed) AS survival FROM days
"""

CRAWL_COVERAGE = f"""
WITH seen AS (
    SELECT *, count(*) OVER (PARTITION BY region, week_start, id) AS times
    FROM (
        SELECT DISTINCT region, {_WEEK} AS week_start, CAST(fecha_scrape AS DATE) AS scraped, id
        FROM snapshot_rows WHERE id IS NOT NULL
    )
)
SELECT region, week_start, CAST(count(DISTINCT scraped) AS INTEGER) AS crawl_days,
    count(DISTINCT id) AS seen_ids, count(DISTINCT id) FILTER (times = 1) AS seen_once,
    count(DISTINCT id) FILTER (times = 2) AS seen_twice,
    seen_ids + (1 - 1 / nullif(crawl_days, 1)) * seen_once * (seen_once - 1) / (2 * seen_twice + 2)
        AS estimated_ids,
    seen_ids / estimated_ids AS coverage
FROM seen GROUP BY region, week_start
"""

WEEKLY_LISTING_CHANGES = f"""
WITH seen AS (
    SELECT DISTINCT region, id, {_WEEK} AS week_start FROM snapshot_rows WHERE id IS NOT NULL
), linked AS (
    SELECT *, lag(week_start) OVER ad AS earlier, lead(week_start) OVER ad AS later
    FROM seen WINDOW ad AS (PARTITION BY region, id ORDER BY week_start)
), gone AS (
    SELECT region, week_start + 7 AS week_start, count(*) AS ids
    FROM linked WHERE later IS DISTINCT FROM linked.week_start + 7 GROUP BY ALL
)
SELECT region, week_start, count(*) AS active_ids,
    count(*) FILTER (earlier IS NULL) AS new_ids,
    count(*) FILTER (earlier = week_start - 7) AS kept_ids,
    count(*) FILTER (earlier < week_start - 7) AS returned_ids,
    coalesce(max(gone.ids), 0) AS gone_ids
FROM linked LEFT JOIN gone USING (region, week_start) GROUP BY region, week_start
"""

WEEKLY_RENT_TREND = f"""
WITH rents AS (
    SELECT region, {_WEEK} AS week_start,
        CAST(precio AS DOUBLE) / if({name_key("moneda")} = '$', 1410, 1) AS rent
    FROM snapshot_rows
    WHERE id IS NOT NULL AND precio > 0 AND {name_key("moneda")} IN ('$', 'usd') AND rent <= 30000
    QUALIFY row_number() OVER (
        PARTITION BY region, week_start, id ORDER BY fecha_scrape DESC, rent DESC
    ) = 1
), weeks AS (
    SELECT region, week_start, count(*) AS listings, median(rent) AS median_rent
    FROM rents GROUP BY ALL
)
SELECT w.*,
    (
        SELECT median(rent) FROM rents r
        WHERE r.region = w.region AND r.week_start BETWEEN w.week_start - 21 AND w.week_start
    ) AS median_rent_4w,
    w.median_rent / p.median_rent AS week_ratio
FROM weeks w LEFT JOIN weeks p ON p.region = w.region AND p.week_start = w.week_start - 7
"""

REPEAT_RENT_INDEX = f"""
WITH prices AS (
    SELECT moneda, {_WEEK} AS week_start, id, precio FROM snapshot_rows
    WHERE id IS NOT NULL AND precio > 0 AND moneda IN ('$', 'USD')
    QUALIFY row_number() OVER (
        PARTITION BY moneda, week_start, id ORDER BY fecha_scrape DESC, precio DESC
    ) = 1
), weeks AS (
    SELECT n.moneda, n.week_start, count(p.id) AS matched_ids,
        coalesce(exp(avg(ln(n.precio / p.precio))), 1) AS week_ratio
    FROM prices n
    LEFT JOIN prices p ON p.moneda = n.moneda AND p.id = n.id AND p.week_start = n.week_start - 7
    GROUP BY ALL
)
SELECT *, 100 * product(week_ratio) OVER (PARTITION BY moneda ORDER BY week_start) AS rent_index
FROM weeks
"""

CONVERT_AT_DATED_RATE = f"""
WITH rated AS (
    SELECT s.*, rate_date, coalesce(ars_per_usd, 1410) AS rate
    FROM snapshot_rows s LEFT JOIN exchange_rates r ON r.rate_date = (
        SELECT max(rate_date) FROM exchange_rates
        WHERE ars_per_usd > 0 AND rate_date <= CAST(s.fecha_scrape AS DATE)
    )
)
SELECT id, region, fecha_scrape, rate_date, rate AS ars_per_usd,
    CASE {name_key("moneda")}
        WHEN '$' THEN {pesos_to_dollars("precio", "rate", 0)}
        WHEN 'usd' THEN TRY_CAST(precio AS DECIMAL(18, 2))
    END AS price_usd,
    {pesos_to_dollars("expensas", "rate", 2)} AS expenses_usd
FROM rated
"""
