SELECT DISTINCT reply_id, feed,
       strftime(run_started_at, '%Y%m%dT%H%M%S%fZ') AS run_id,
       date_trunc('minute', run_started_at) AS snapshot_time,
       CAST(run_started_at AS DATE) AS snapshot_date,
       run_started_at AS ingested_at,
       CASE feed WHEN 'perp_book' THEN 'rest_order_book'
                 WHEN 'option_summary' THEN 'rest_get_book_summary_by_currency'
                 WHEN 'futures_summary' THEN 'rest_get_book_summary_by_currency'
                 WHEN 'option_ticker' THEN 'rest_ticker'
                 WHEN 'option_book' THEN 'rest_get_order_book'
                 WHEN 'trades' THEN 'rest_get_last_trades_by_currency'
                 WHEN 'instruments' THEN 'rest_get_instruments'
                 WHEN 'index_price' THEN 'rest_get_index_price'
                 WHEN 'vol_candles' THEN 'rest_get_volatility_index_data' END AS source,
       'v1' AS schema_version
FROM responses
