WITH texts AS (
    SELECT doc_id, item_id, is_item, row_number() OVER () AS row_no,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (SELECT doc_id, text, false AS is_item FROM documents UNION ALL BY NAME SELECT item_id, text, true AS is_item FROM benchmark)
),
numbered AS MATERIALIZED (FROM texts),
widths AS (SELECT DISTINCT least(len(words), 13) AS width FROM numbered WHERE is_item AND len(words) > 0),
placed AS (
    SELECT row_no, item_id, is_item, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS start
    FROM numbered
),
ahead AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS next_words
    FROM placed
),
runs AS (
    SELECT row_no, item_id, is_item, start, width, array_to_string(next_words[:width], ' ') AS run
    FROM ahead JOIN widths ON len(next_words) >= width AND (NOT is_item OR width = least(n_words, 13))
),
hit_words AS (
    SELECT passage.row_no, item.item_id::VARCHAR AS item_id, unnest(range(passage.start, passage.start + passage.width)) AS place
    FROM runs passage JOIN runs item ON passage.run = item.run AND item.is_item AND NOT passage.is_item
),
hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY row_no
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM numbered LEFT JOIN hits USING (row_no)
WHERE NOT is_item
