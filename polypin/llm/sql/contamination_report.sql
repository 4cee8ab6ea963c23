WITH split AS (
    SELECT id, is_item, row_number() OVER () AS row_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, text, false AS is_item FROM documents
          UNION ALL SELECT item_id, text, true FROM benchmark)
), sizes AS (
    SELECT list(DISTINCT least(len(words), 13)) AS sizes FROM split WHERE is_item AND len(words) > 0
), runs AS (
    SELECT id, is_item, row_id, size, unnest(range(len(words) - size + 1)) AS start,
        unnest([array_to_string(words[i + 1:i + size], ' ')
                FOR i IN range(len(words) - size + 1)]) AS run
    FROM (SELECT *, unnest(if(is_item, [least(len(words), 13)], (SELECT sizes FROM sizes))) AS size
          FROM split WHERE len(words) > 0)
), hits AS (
    SELECT row_id, count(DISTINCT word) AS n_hit,
        list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT text.row_id, item.id AS item_id,
              unnest(range(text.start, text.start + text.size)) AS word
          FROM runs AS text JOIN runs AS item USING (run) WHERE item.is_item AND NOT text.is_item)
    GROUP BY row_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (row_id) WHERE NOT is_item
