WITH once AS (
    SELECT DISTINCT reply_id, feed, run_started_at, landed_at FROM responses
), d AS (
    SELECT *, (epoch_us(landed_at) - epoch_us(run_started_at)) / 1e6 AS delay,
           lag(run_started_at) OVER (ORDER BY reply_id) AS prev_run
    FROM once
)
SELECT feed,
       CASE WHEN delay < 60 THEN '<1m' WHEN delay < 3600 THEN '1m-1h' WHEN delay < 86400 THEN '1h-1d' ELSE '>=1d' END AS bucket,
       count(*) AS replies, max(delay) AS max_delay_s, count(*) FILTER (WHERE run_started_at < prev_run) AS out_of_order
FROM d GROUP BY ALL
