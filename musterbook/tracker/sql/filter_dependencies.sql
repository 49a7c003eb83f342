WITH searches AS (
    SELECT id, regexp_extract_all(reqcontent, '"[^"]*"?|[,=!<>~()]|[^\x09-\x0D ",=!<>~()]+') AS tokens
    FROM saved_filters
), tokens AS (
    SELECT id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM searches
), marked AS (
    SELECT *, translate(token, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word,
           token LIKE '"%' OR (token NOT IN (',', '=', '!', '<', '>', '~', '(', ')')
               AND lead(token, 1, '') OVER (PARTITION BY id ORDER BY place) != '(') AS is_value
    FROM tokens
), fields AS (
    SELECT id, place, list(word) OVER (PARTITION BY id ORDER BY place
                                       ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING) AS next,
           CASE WHEN word IN ('project', 'status') THEN word
                WHEN word = 'key' THEN 'issue'
                WHEN word IN ('assignee', 'reporter', 'creator') THEN 'user' END AS kind
    FROM marked
    QUALIFY kind IS NOT NULL
), lists AS (
    SELECT id, kind, opened,
           (SELECT min(place) FROM marked m WHERE m.id = f.id AND token = ')' AND place > opened)
               AS closed
    FROM (SELECT id, kind,
                 place + CASE WHEN next[:2] = ['in', '('] THEN 2
                              WHEN next = ['not', 'in', '('] THEN 3 END AS opened
          FROM fields) f
), named AS (
    SELECT id, kind, token
    FROM fields f JOIN marked m USING (id)
    WHERE is_value
      AND m.place = f.place + CASE WHEN next[1] = '=' THEN 2 WHEN next[:2] = ['!', '='] THEN 3 END
    UNION ALL
    SELECT id, kind, token
    FROM lists JOIN marked USING (id)
    WHERE place > opened AND place < closed AND (closed - opened) % 2 = 0
    QUALIFY is_value AND bool_and(if((place - opened) % 2 = 1, is_value, token = ','))
        OVER (PARTITION BY id, opened)
)
SELECT DISTINCT id AS filter_id, kind, trim(token, '"') AS target,
    CASE WHEN kind = 'user' AND target IN (SELECT username FROM account_mirror WHERE is_deleted)
         THEN 'left'
         WHEN kind = 'user' AND target IN (SELECT user_name FROM tracker_users)
           OR kind = 'issue' AND target IN (SELECT issuekey FROM {{issues_view}})
           OR kind = 'project'
              AND target IN (SELECT label FROM tracker_catalog WHERE source_table = 'project')
           OR kind = 'status'
              AND target IN (SELECT label FROM tracker_catalog WHERE source_table = 'issuestatus')
         THEN 'known'
         ELSE 'unknown' END AS state
FROM named
