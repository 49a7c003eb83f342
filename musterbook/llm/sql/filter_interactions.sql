WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
           concat(CASE WHEN len(words) < 50 THEN 'A' END,
                  CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' END,
                  CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body)
                       THEN 'C' END,
                  CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
                  CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END) AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), runs AS (
    SELECT *, contains(failed, filter_order[step]) AS fails,
           length(translate(failed, left(filter_order, step - 1), '')) = length(failed) AS arrives
    FROM judged, orders, range(1, 6) steps(step)
), counts AS (
    SELECT part, filter_order, step::INTEGER AS step,
           count(*) FILTER (arrives AND NOT fails) AS kept,
           count(*) FILTER (arrives AND fails) AS removed,
           count(*) FILTER (fails AND NOT arrives) AS redundant,
           count(*) FILTER (fails AND length(failed) = 1) AS unique_fails,
           count(*) FILTER (arrives AND fails AND good) AS good_lost,
           count(*) FILTER (arrives AND fails AND toxic) AS toxic_lost
    FROM runs
    GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley
FROM counts
