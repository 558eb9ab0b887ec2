WITH m AS (
    SELECT DISTINCT feed, date_trunc('minute', run_started_at) AS minute FROM responses
), l AS (
    SELECT feed, minute, lag(minute) OVER (PARTITION BY feed ORDER BY minute) AS prev FROM m
)
SELECT feed, prev + INTERVAL 1 MINUTE AS gap_start, minute - INTERVAL 1 MINUTE AS gap_end,
       CAST((epoch(minute) - epoch(prev)) / 60 - 1 AS BIGINT) AS missing_minutes
FROM l WHERE prev IS NOT NULL AND minute > prev + INTERVAL 1 MINUTE
