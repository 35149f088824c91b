WITH texts AS (
    SELECT doc_id, item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id, NULL AS item, text FROM documents
        UNION ALL
        SELECT NULL, CAST(item_id AS VARCHAR), text FROM benchmark
    )
),
item_windows AS (
    SELECT item, least(len(words), 10) AS width, unnest(
        [array_to_string(words[n:n + 9], ' ') FOR n IN range(1, greatest(len(words) - 8, 2))]
    ) AS run
    FROM texts WHERE doc_id IS NULL AND len(words) > 0
),
by_width AS (
    SELECT doc_id, words, unnest((SELECT list(DISTINCT width) FROM item_windows)) AS width
    FROM texts WHERE doc_id IS NOT NULL
),
document_windows AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start, unnest(
        [array_to_string(words[n:n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)]
    ) AS run
    FROM by_width
),
hit_words AS (
    SELECT doc_id, item, unnest(range(start, start + width)) AS place
    FROM document_windows JOIN item_windows USING (run)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
