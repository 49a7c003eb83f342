WITH dated AS (
    SELECT * FROM {{valid_feed}} WHERE changed IS NOT NULL
), marked AS (
    SELECT *, (SELECT max(e.changed) FROM dated e WHERE e.export_day < d.export_day) AS watermark
    FROM dated d
)
SELECT
    seq,
    username,
    changed AS change_day,
    watermark,
    EXISTS (
        SELECT 1 FROM marked newer
        WHERE newer.username = late.username AND newer.entry_rank > late.entry_rank
          AND (newer.changed < newer.watermark) IS NOT TRUE
    ) AS superseded
FROM marked late
WHERE changed < watermark
