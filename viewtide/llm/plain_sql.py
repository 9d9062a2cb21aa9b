"""DuckDB reference implementations of two corpus queries, for tests. Not designed to scale."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH
texts AS (
    SELECT
        doc_id,
        item_id::VARCHAR AS item_id,
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
),
item_windows AS (
    SELECT item_id, length, words[start:start + length - 1] AS run
    FROM (
        SELECT *, least(len(words), 13) AS length, unnest(range(1, len(words) + 1)) AS start
        FROM texts
        WHERE doc_id IS NULL
    )
    WHERE len(run) = length
),
ahead AS (
    SELECT
        doc_id,
        start,
        list(word) OVER (
            PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
        ) AS words
    FROM (
        SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start
        FROM texts
        WHERE doc_id IS NOT NULL
    )
),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + length)) AS place
    FROM (
        SELECT doc_id, start, length, words[:length] AS run
        FROM ahead, (SELECT DISTINCT length FROM item_windows)
    )
    JOIN item_windows USING (length, run)
)
SELECT
    doc_id,
    n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

DOCUMENTS_WITHOUT_BOILERPLATE_SQL = """
WITH
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, unnest(range(len(parts))) AS place
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
    )
),
boilerplate AS (
    SELECT source, bare, true AS is_dropped
    FROM lines
    JOIN (SELECT source, count(*) AS pages FROM documents GROUP BY source) USING (source)
    WHERE bare <> ''
    GROUP BY source, bare, pages
    HAVING count(DISTINCT doc_id) >= 5 AND count(DISTINCT doc_id) / pages > 0.01
),
rebuilt AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (is_dropped IS NULL), '') AS kept,
        count(is_dropped) AS n_dropped
    FROM lines
    LEFT JOIN boilerplate USING (source, bare)
    GROUP BY doc_id
)
SELECT doc_id, source, kept AS text, length(kept) AS n_chars, coalesce(n_dropped, 0) AS n_dropped
FROM documents
LEFT JOIN rebuilt USING (doc_id)
"""
