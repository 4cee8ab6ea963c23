WITH split AS (
    SELECT doc_id, row_number() OVER () AS row_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT *, if(count(*) OVER ahead = 50, md5(string_agg(word, ' ') OVER ahead), NULL) AS run
    FROM (SELECT doc_id, row_id, unnest(words) AS word, unnest(range(len(words))) AS place
          FROM split)
    WINDOW ahead AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT row_id, place, word,
        bool_or(repeats) OVER (PARTITION BY row_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM (SELECT *, (run IS NOT NULL AND min(doc_id) OVER (PARTITION BY run) < doc_id) IS TRUE
              AS repeats FROM windows)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN judged USING (row_id) GROUP BY row_id, doc_id
