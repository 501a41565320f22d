WITH worded AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents UNION ALL SELECT 'item', item_id, text FROM benchmark)
), item_windows AS (
    SELECT DISTINCT id AS item_id, width, array_to_string(words[start:start + width - 1], ' ') AS passage
    FROM (SELECT *, least(len(words), 10) AS width, unnest(range(1, len(words) - least(len(words), 10) + 2)) AS start
          FROM worded WHERE kind = 'item' AND len(words) > 0)
), document_windows AS (
    SELECT id, width, start, array_to_string(words[start:start + width - 1], ' ') AS passage
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS start
          FROM worded, (SELECT DISTINCT width FROM item_windows) WHERE kind = 'document')
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT id, item_id, unnest(range(start, start + width)) AS place
          FROM document_windows JOIN item_windows USING (width, passage))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE kind = 'document'
