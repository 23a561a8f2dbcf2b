WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
),
windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[n:n + 9], ' ') FOR n IN range(1, len(words) - width + 2)]) AS phrase
    FROM worded
    WHERE item_id IS NOT NULL AND words != []
),
phrases AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[n:n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)]) AS phrase
    FROM worded, (SELECT DISTINCT width FROM windows)
    WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS word
          FROM phrases JOIN windows USING (width, phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
