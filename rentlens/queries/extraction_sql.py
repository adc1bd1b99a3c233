"""The page and card queries in plain DuckDB SQL."""

_SPACE = r"[\t\n\v\f\r\x{85}\pZ]"


def _parse_integer_sql(text: str) -> str:
    return f"CAST(CASE WHEN regexp_full_match({text}, '[0-9]{{1,18}}') THEN {text} END AS BIGINT)"


SCAN_PAGES = """
WITH numbered AS (
    SELECT *, regexp_extract(url, '-pagina-([0-9]{1,9})$', 1) AS digits FROM search_pages
), tagged AS (
    SELECT page_id, region, run_ts,
        CAST(CASE WHEN region IS NOT NULL THEN digits END AS INTEGER) AS page_no,
        status IS NULL OR status >= 400 OR html IS NULL AS failed
    FROM numbered LEFT JOIN crawl_regions ON digits <> '' AND ends_with(
        url, '/departamento-alquiler-localidad-' || slug || '-orden-masnuevos-pagina-' || digits
    )
)
SELECT page_id, region, run_ts, page_no, CASE
    WHEN region IS NULL THEN 'unknown_url'
    WHEN page_no < 1 OR page_no > 50 THEN 'out_of_range'
    WHEN failed THEN 'failed'
    WHEN EXISTS (
        SELECT 1 FROM tagged e
        WHERE e.region = t.region AND e.run_ts = t.run_ts AND e.page_no = t.page_no
            AND e.page_id < t.page_id AND NOT e.failed
    ) THEN 'repeat'
    ELSE 'ok'
END AS outcome
FROM tagged t
"""

CRAWL_RUN_AUDIT = f"""
WITH runs AS (
    SELECT region, run_ts,
        count(*) FILTER (outcome = 'ok') AS ok_pages,
        count(*) FILTER (outcome = 'repeat') AS repeat_pages,
        count(*) FILTER (outcome = 'failed') AS failed_pages,
        max(page_no) AS last_page_no,
        coalesce(list(page_no) FILTER (outcome = 'ok'), []) AS good,
        coalesce(list(page_no) FILTER (outcome = 'failed'), []) AS bad
    FROM ({SCAN_PAGES}) WHERE outcome IN ('ok', 'repeat', 'failed') GROUP BY region, run_ts
)
SELECT * EXCLUDE (good, bad), len(list_intersect(good, bad)) AS recovered_pages,
    CAST([n FOR n IN range(1, last_page_no + 1) IF NOT list_contains(good, n)] AS INTEGER[])
        AS missing_pages
FROM runs
"""

# Cards that have an anchor, with their position in the run, consecutive duplicate count
# and the run's early stop position.
JUDGED_CARDS = """
WITH placed AS (
    SELECT *,
        row_number() OVER (PARTITION BY region, run_ts ORDER BY page_no, card_pos, card_id)
            AS place,
        row_number() OVER (PARTITION BY region, run_ts, id ORDER BY page_no, card_pos, card_id) = 1
            AS fresh
    FROM listing_cards WHERE has_anchor
), streaks AS (
    SELECT *, place - max(CASE WHEN fresh THEN place END)
        OVER (PARTITION BY region, run_ts ORDER BY place) AS streak
    FROM placed
)
SELECT *, min(CASE WHEN streak = 5 THEN place END) OVER (PARTITION BY region, run_ts) AS stop,
    region IN (SELECT region FROM crawl_regions WHERE NOT dedup) AS exempt
FROM streaks
"""

FIRST_SEEN_CARDS = f"""
SELECT card_id, region, run_ts, page_no, card_pos, id
FROM ({JUDGED_CARDS}) WHERE exempt OR (fresh AND (stop IS NULL OR place < stop))
"""

EARLY_STOP_LOSSES = f"""
SELECT region, run_ts, count(*) AS cards, count(*) FILTER (fresh) AS distinct_ids,
    max(streak) AS longest_streak,
    max(page_no) FILTER (place = stop) AS stop_page_no,
    max(card_pos) FILTER (place = stop) AS stop_card_pos,
    count(*) FILTER (fresh AND place > stop) AS lost_ids
FROM ({JUDGED_CARDS}) GROUP BY region, run_ts
"""

PARSE_CARD_NUMBERS = f"""
WITH texts AS (
    SELECT card_id,
        replace(list_filter(
            regexp_split_to_array(
                replace(replace(replace(price_text, '$', ''), '.', ''), 'USD', ''), '{_SPACE}+'
            ),
            lambda token: token <> ''
        )[1], ',', '') AS price,
        regexp_replace(
            replace(string_split(string_split(expenses_text, chr(10))[1], '$')[-1], '.', ''),
            '^{_SPACE}+|{_SPACE}+$', '', 'g'
        ) AS expenses,
        replace(string_split(area_text, ' ')[1], ',', '.') AS area,
        string_split(bedrooms_text, ' ')[1] AS bedrooms
    FROM listing_cards
)
SELECT card_id, {_parse_integer_sql("price")} AS precio, {_parse_integer_sql("expenses")} AS expensas,
    CAST(CASE WHEN regexp_full_match(area, '[0-9]{{1,18}}([.][0-9]+)?') THEN area END AS DOUBLE)
        AS superficie,
    {_parse_integer_sql("bedrooms")} AS dormitorios
FROM texts
"""

PARSE_ROOMS = f"""
WITH found AS (
    SELECT card_id, lower(title) AS lowered,
        regexp_extract(lowered, '([0-9]+){_SPACE}*amb', 1) AS digits,
        regexp_extract(
            lowered, '(uno|dos|tres|cuatro|cinco|seis|siete|ocho|nueve|diez)({_SPACE}*)amb',
            ['word', 'gap']
        ) AS spelled
    FROM listing_cards
)
SELECT card_id, coalesce(
    CASE
        WHEN digits <> '' THEN {_parse_integer_sql("digits")}
        WHEN spelled.gap <> '' THEN list_position(
            ['uno', 'dos', 'tres', 'cuatro', 'cinco', 'seis', 'siete', 'ocho', 'nueve', 'diez'],
            spelled.word
        )
    END,
    CASE WHEN contains(lowered, 'monoambiente') THEN 1 END
) AS ambientes
FROM found
"""

SPLIT_LOCATION = """
SELECT card_id,
    CASE WHEN parts[-1] = 'Capital Federal' THEN parts[1] ELSE parts[-1] END AS barrio,
    CASE WHEN parts[-1] <> 'Capital Federal' THEN parts[1] END AS sub_barrio
FROM (SELECT card_id, string_split(substr(location_text, 29), ', ') AS parts FROM listing_cards)
"""

PARSE_FAILURES = f"""
WITH cards AS (SELECT * FROM listing_cards JOIN ({PARSE_CARD_NUMBERS}) USING (card_id)),
unread (card_id, field_name, shown) AS (
    SELECT card_id, 'price_text', price_text FROM cards WHERE precio IS NULL
    UNION ALL SELECT card_id, 'expenses_text', expenses_text FROM cards WHERE expensas IS NULL
    UNION ALL SELECT card_id, 'area_text', area_text FROM cards WHERE superficie IS NULL
    UNION ALL SELECT card_id, 'bedrooms_text', bedrooms_text FROM cards WHERE dormitorios IS NULL
)
SELECT field_name,
    regexp_replace(regexp_replace(shown, '[0-9]+', '9', 'g'), '{_SPACE}+', ' ', 'g') AS text_shape,
    count(*) AS cards, min(card_id) AS example_card_id
FROM unread WHERE shown IS NOT NULL GROUP BY ALL
"""

PLAN_CRAWL_DEPTH = """
WITH ads AS (
    SELECT region, run_ts, page_no,
        row_number() OVER (PARTITION BY region, id ORDER BY run_ts, page_no) = 1 AS is_new
    FROM listing_cards WHERE has_anchor AND id IS NOT NULL AND page_no BETWEEN 1 AND 50
    QUALIFY run_ts > min(run_ts) OVER (PARTITION BY region)
), depths AS (
    SELECT region, page_no, count(DISTINCT run_ts) AS runs, count(*) FILTER (is_new) AS new_ads,
        sum(new_ads) OVER (PARTITION BY region ORDER BY page_no) AS reached,
        nullif(sum(new_ads) OVER (PARTITION BY region), 0) AS total
    FROM ads GROUP BY region, page_no
)
SELECT region, page_no, runs, new_ads, reached / total AS reached_share,
    min(if(20 * reached >= 19 * total, page_no, 50)) OVER (PARTITION BY region) AS page_limit
FROM depths
"""
