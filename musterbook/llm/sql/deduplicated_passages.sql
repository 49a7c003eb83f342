WITH words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS size
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) AS passage
    FROM words
), judged AS (
    SELECT *, place + 50 <= size AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM windows
), covered AS (
    SELECT *,
           bool_or(repeats) OVER (along ROWS 49 PRECEDING) AS goes,
           bool_or(repeats) OVER (along ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS previous_goes
    FROM judged
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id,
       count(word) AS n_words,
       count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256,
       count(*) FILTER (goes AND previous_goes IS NOT TRUE) AS n_intervals
FROM (SELECT doc_id FROM documents) LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
