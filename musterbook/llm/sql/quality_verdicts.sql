WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           string_split(body, chr(10)) AS lines,
           list_filter(lines, lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS worded
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(len(words))) AS place,
           unnest(words) AS one, unnest(words[2:]) AS two, unnest(words[3:]) AS three
    FROM texts
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (SELECT * FROM windows WHERE three IS NOT NULL
          QUALIFY count(*) OVER (PARTITION BY doc_id, one, two, three) > 1), range(3) steps(step)
    GROUP BY doc_id
), lines AS (
    SELECT *, regexp_replace(lower(line), '[^\pL\pN]', '', 'g') AS plain
    FROM (SELECT doc_id, source, md5(body) AS content, unnest(lines) AS line FROM texts)
), counted AS (
    SELECT *, length(line) AS chars,
           count(DISTINCT content) OVER (PARTITION BY source, plain) AS holders,
           plain != '' AND holders > 5
               AND holders > 0.01 * count(DISTINCT content) OVER (PARTITION BY source) AS frequent
    FROM lines
), tried AS (
    SELECT *, sum(if(frequent, 0, chars)) OVER (PARTITION BY doc_id) AS rest,
           rest < 100 OR 2 * rest < sum(chars) OVER (PARTITION BY doc_id) AS too_thin
    FROM counted
), marked AS (
    SELECT doc_id, chars,
           frequent AND NOT (bool_and(too_thin) OVER same AND content = min(content) OVER same)
               AS goes
    FROM tried
    WINDOW same AS (PARTITION BY source, plain)
), losses AS (
    SELECT doc_id, count(*) FILTER (goes) AS n_removed_lines,
           sum(if(goes, 0, chars)) AS kept_chars,
           n_removed_lines > 0 AND (kept_chars < 100 OR 2 * kept_chars < sum(chars)) AS depleted
    FROM marked
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(worded) - len(list_distinct(worded)) AS n_dup_lines,
       coalesce(repeats.n, 0) AS n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed AND NOT depleted AS kept,
       depleted,
       n_removed_lines
FROM texts JOIN losses USING (doc_id) LEFT JOIN repeats USING (doc_id)
