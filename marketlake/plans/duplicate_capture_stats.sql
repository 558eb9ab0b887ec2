WITH per AS (
    SELECT date_trunc('hour', snapshot_time) AS hour, instrument_name, trade_id,
           count(*) AS n, count(*) FILTER (WHERE source = 'backfill') AS backfill
    FROM trade_tape GROUP BY ALL
), marked AS (
    SELECT *, hour > min(hour) OVER (PARTITION BY instrument_name, trade_id) AS cross_hour
    FROM per
)
SELECT hour, sum(n) AS rows, count(*) AS trades, sum(n) - count(*) AS repeats,
       count(*) FILTER (WHERE cross_hour) AS cross_hour, sum(backfill) AS backfill_rows
FROM marked GROUP BY hour
