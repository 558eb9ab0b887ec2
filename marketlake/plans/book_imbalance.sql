WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, depth, event_time
                                     ORDER BY ingested_at DESC, run_id DESC) AS rn
        FROM perp_books)
    WHERE rn = 1
), q AS (
    SELECT symbol, depth, event_time,
           coalesce(list_sum(list_transform(bids[1:5], lambda x: coalesce(x.amount, 0.0))), 0.0) AS bid_qty,
           coalesce(list_sum(list_transform(asks[1:5], lambda x: coalesce(x.amount, 0.0))), 0.0) AS ask_qty,
           bids[1].price AS b, asks[1].price AS a,
           len(bids) > 0 AND len(asks) > 0 AS both_sides
    FROM latest
)
SELECT symbol, depth, event_time, bid_qty, ask_qty,
       CASE WHEN bid_qty + ask_qty <> 0 THEN (bid_qty - ask_qty) / (bid_qty + ask_qty) END AS imbalance,
       CASE WHEN both_sides AND (b + a) / 2 > 0 THEN (b + a) / 2 END AS mid,
       CASE WHEN both_sides AND (b + a) / 2 > 0 THEN (a - b) / ((b + a) / 2) * 10000 END AS spread_bps
FROM q
