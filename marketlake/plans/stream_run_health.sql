-- Final per ten-minute run window and feed: replies, fetch errors, unreadable replies, mean fetch time.
WITH once AS (
    SELECT * FROM responses QUALIFY row_number() OVER (PARTITION BY reply_id) = 1
)
SELECT time_bucket(INTERVAL 10 MINUTE, run_started_at) AS window_start, feed, count(*) AS replies,
       count(*) FILTER (WHERE error IS NOT NULL) AS fetch_errors,
       count(*) FILTER (WHERE error IS NULL AND CASE WHEN body IS NULL OR NOT json_valid(body) THEN true
                                                     ELSE json_type(body) <> 'OBJECT' OR NOT json_exists(body, '$.result') END) AS unreadable,
       avg(fetch_duration_s) AS mean_fetch_s
FROM once GROUP BY ALL
