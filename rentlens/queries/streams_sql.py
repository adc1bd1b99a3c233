"""DuckDB equivalents of the streaming jobs' output after all input has been processed."""

from rentlens.queries.cleaning_sql import (
    CONVERT,
    FIX,
    NORMALIZE,
    RAW,
    STANDARDIZE,
    chain_steps,
    exact_median,
    name_key,
    rounded_quotient,
)
from rentlens.queries.extraction_sql import JUDGED_CARDS, SCAN_PAGES
from rentlens.queries.market_sql import CORRELATION, LINE, LISTINGS
from rentlens.queries.snapshots_sql import PRICE_STEPS, RAW_COLUMNS

STREAM_EARLY_STOP = f"""
SELECT region, run_ts,
    count(*) FILTER (exempt OR (fresh AND (stop IS NULL OR place < stop))) AS kept_cards,
    max(page_no) FILTER (place = stop AND NOT exempt) AS stop_page_no
FROM ({JUDGED_CARDS}) GROUP BY region, run_ts
"""

STREAM_FETCH_HEALTH = f"""
WITH windows AS (
    SELECT coalesce(region, 'unknown') AS region, status, p.run_ts, stored_at,
        time_bucket(INTERVAL 6 HOURS, p.run_ts) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM search_pages p JOIN ({SCAN_PAGES}) USING (page_id)
)
SELECT region, window_start, count(*) AS page_count,
    count(*) FILTER (status IS NULL) AS transport_errors,
    count(*) FILTER (status >= 400) AS http_errors, count(*) FILTER (status = 429) AS throttled,
    count(*) FILTER (stored_at > run_ts + INTERVAL 1 HOUR) AS late_pages
FROM windows GROUP BY ALL
"""

_LOADED = RAW.replace(
    "raw_listings", f"(SELECT {RAW_COLUMNS}, fecha_scrape FROM snapshot_rows)"
)
_ARRIVING = chain_steps(_LOADED, NORMALIZE, STANDARDIZE, *FIX, CONVERT)

STREAM_BARGAIN_ALERTS = f"""
WITH norms AS (
    SELECT city, neighborhood, {exact_median("price_per_m2")} AS norm FROM {LISTINGS} GROUP BY ALL
), arriving AS (
    SELECT id, fecha_scrape, {name_key("city")} AS city, {name_key("neighborhood")} AS neighborhood,
        CAST({rounded_quotient("price", "area_m2", 2)} AS DECIMAL(20, 2)) AS price_per_m2
    FROM ({_ARRIVING}) WHERE id IS NOT NULL AND currency = 'USD' AND area_m2 > 0
)
SELECT id, min(fecha_scrape) AS first_bargain_at, min(price_per_m2) AS lowest_price_per_m2
FROM arriving JOIN norms USING (city, neighborhood)
WHERE price_per_m2 >= 0.4 * norm AND price_per_m2 < 0.7 * norm GROUP BY id
"""

STREAM_PRICE_CHANGES = f"""
SELECT id, count(*) FILTER (alike AND precio > old_precio) AS raises,
    count(*) FILTER (alike AND precio < old_precio) AS cuts,
    count(*) FILTER (NOT alike AND NOT is_first) AS currency_switches,
    last(precio ORDER BY fecha_scrape) AS precio, last(moneda ORDER BY fecha_scrape) AS moneda
FROM (SELECT *, moneda IS NOT DISTINCT FROM old_moneda AS alike FROM ({PRICE_STEPS}))
GROUP BY id HAVING raises + cuts + currency_switches > 0
"""

STREAM_PRICE_SIZE_FIT = f"""
SELECT state, unit, count(*) AS pairs, {LINE}, {CORRELATION}
FROM {LISTINGS} WHERE area_m2 IS NOT NULL GROUP BY state, unit
"""
