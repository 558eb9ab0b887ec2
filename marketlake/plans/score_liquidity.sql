WITH once AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY currency, snapshot_time, instrument_name
                                     ORDER BY ingested_at DESC, open_interest DESC NULLS LAST) AS rn
        FROM chain_quotes)
    WHERE rn = 1
),
scored AS (
    SELECT *,
           CASE WHEN bid_price IS NOT NULL AND ask_price IS NOT NULL AND ask_price > 0 THEN 1.0 ELSE 0.0 END AS bonus,
           CASE WHEN bid_price IS NOT NULL AND ask_price IS NOT NULL AND ask_price > 0 AND (bid_price + ask_price) / 2 > 0
                THEN greatest(0.0, (ask_price - bid_price) / ((bid_price + ask_price) / 2)) ELSE 0.0 END AS penalty
    FROM once
), scored2 AS (
    SELECT *, coalesce(open_interest, 0.0) + coalesce(volume, 0.0) + coalesce(volume_usd, 0.0) / 10000 + bonus - penalty AS score
    FROM scored
)
SELECT currency, snapshot_time, instrument_name, bonus, penalty, score FROM scored2
