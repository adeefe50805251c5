-- The words of each document that lie in a window of a benchmark item, from comparing all windows.
WITH texts AS (
    SELECT doc_id, item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id, NULL AS item_id, text FROM documents
        UNION ALL SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
    )
),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts WHERE item_id IS NULL
),
following AS (
    SELECT doc_id, start,
           list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM words
),
windows AS (
    SELECT item_id, words[start:start + 12] AS words
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 11, 2))) AS start FROM texts WHERE item_id IS NOT NULL)
    WHERE len(words) > 0
),
passages AS (
    SELECT doc_id, start, width, words[1:width] AS words
    FROM following, (SELECT DISTINCT len(words) AS width FROM windows)
    WHERE width <= len(words)
),
hits AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT *, unnest(range(start, start + width)) AS position FROM passages JOIN windows USING (words))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE item_id IS NULL
