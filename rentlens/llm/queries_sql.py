"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

EMBEDDING_GROUPS = """
WITH RECURSIVE comparable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id AS a, b.vec_id AS b
    FROM comparable a JOIN comparable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.93 END
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, b FROM reached JOIN links ON other = a
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""

PHRASE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]'
        )) AS piece
        FROM documents
    )
), frequent AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS a
    FROM (
        SELECT lang, unnest(list_transform(
            range(len(words) - size + 1), lambda i: array_to_string(words[i + 1:i + size], ' ')
        )) AS phrase
        FROM pieces, range(1, 5) sizes(size)
    )
    GROUP BY lang, phrase HAVING a >= 30
), nested AS (
    SELECT lang, array_to_string(words[i:j], ' ') AS phrase, max(a) AS longer
    FROM frequent, range(1, 5) starts(i), range(1, 5) ends(j)
    WHERE i < j AND j <= len(words) AND j - i + 1 < len(words) GROUP BY 1, 2
), cuts AS (
    SELECT lang, phrase, a, k,
        array_to_string(words[:k], ' ') AS head, array_to_string(words[k + 1:], ' ') AS tail
    FROM frequent LEFT JOIN nested USING (lang, phrase), range(1, 4) places(k)
    WHERE k < len(words) AND 100 * coalesce(longer, 0) < 80 * a
), scored AS (
    SELECT c.lang, c.phrase, c.a, x.a AS l, y.a AS r,
        (2000000::HUGEINT * c.a // (x.a + y.a))::BIGINT AS score
    FROM cuts c
    JOIN frequent x ON x.lang = c.lang AND x.phrase = c.head
    JOIN frequent y ON y.lang = c.lang AND y.phrase = c.tail
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), arrangements(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM arrangements, letters
    WHERE NOT contains(filter_order, letter)
), texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT doc_id, part, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
    ) AS failed
    FROM texts
), tallies AS (
    SELECT part, failed, count(*) AS docs,
        count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE quality = 1)) AS good,
        count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1)) AS toxic
    FROM judged GROUP BY part, failed
), steps AS (
    SELECT *, instr(filter_order, letter)::INT AS step, contains(failed, letter) AS fails,
        translate(failed, left(filter_order, step - 1), '') <> failed AS gone
    FROM tallies, arrangements, letters WHERE length(filter_order) = 5
)
SELECT part, filter_order, step,
    sum(if(NOT gone AND NOT fails, docs, 0))::BIGINT AS kept,
    sum(if(NOT gone AND fails, docs, 0))::BIGINT AS removed,
    sum(if(gone AND fails, docs, 0))::BIGINT AS redundant,
    sum(if(failed = letter, docs, 0))::BIGINT AS unique_fails,
    sum(if(NOT gone AND fails, good, 0))::BIGINT AS good_lost,
    sum(if(NOT gone AND fails, toxic, 0))::BIGINT AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM steps GROUP BY part, filter_order, step, letter
"""
