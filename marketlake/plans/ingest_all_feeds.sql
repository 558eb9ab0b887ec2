-- Per run and feed: replies, failed replies, accepted and rejected records (landed copies once).
WITH once AS (
    SELECT * FROM responses
    QUALIFY row_number() OVER (PARTITION BY reply_id) = 1
), env AS (
    SELECT reply_id, run_started_at, feed, requested_symbol,
           CASE requested_currency WHEN 'BTC' THEN 'BTC-' WHEN 'ETH' THEN 'ETH-' WHEN 'SOL' THEN 'SOL_USDC-' END AS prefix,
           CASE WHEN error IS NULL AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' THEN
                CASE WHEN feed IN ('option_summary', 'futures_summary', 'instruments', 'trades') AND json_type(body, '$.result') = 'ARRAY'
                          THEN json_extract(body, '$.result')
                     WHEN feed = 'trades' AND json_type(body, '$.result.trades') = 'ARRAY' THEN json_extract(body, '$.result.trades')
                     WHEN feed = 'vol_candles' AND json_type(body, '$.result.data') = 'ARRAY' THEN json_extract(body, '$.result.data')
                     WHEN feed IN ('perp_book', 'option_ticker', 'option_book', 'index_price') AND json_type(body, '$.result') = 'OBJECT'
                          THEN CAST('[' || CAST(json_extract(body, '$.result') AS VARCHAR) || ']' AS JSON) END END AS arr
    FROM once
), el AS (
    SELECT env.*, env.arr -> p.pos AS e
    FROM env, LATERAL (SELECT unnest(range(json_array_length(env.arr)::BIGINT)) AS pos) p
    WHERE env.arr IS NOT NULL
), named AS (
    SELECT *, CASE WHEN json_type(e, '$.instrument_name') <> 'NULL' THEN json_extract_string(e, '$.instrument_name') END AS name,
           CASE WHEN coalesce(CASE WHEN json_type(e, '$.instrument_name') <> 'NULL' THEN json_extract_string(e, '$.instrument_name') END, '') <> '' THEN CASE WHEN json_type(e, '$.instrument_name') <> 'NULL' THEN json_extract_string(e, '$.instrument_name') END
                ELSE upper(regexp_replace(requested_symbol, '^\s+|\s+$', '', 'g')) END AS fallback_name
    FROM el
), cls AS (
    SELECT reply_id,
           CASE WHEN feed IN ('option_summary', 'futures_summary', 'instruments', 'trades')
                     AND (json_type(e) <> 'OBJECT' OR NOT coalesce(starts_with(name, prefix), false)) THEN 'dropped'
                WHEN feed = 'vol_candles' AND json_type(e) <> 'ARRAY' THEN 'dropped'
                WHEN feed = 'trades' THEN CASE WHEN coalesce(coalesce(name, '') <> '' AND coalesce(CASE WHEN json_type(e, '$.trade_id') <> 'NULL' THEN json_extract_string(e, '$.trade_id') END, '') <> '' AND json_type(e, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') AND list_bool_and([json_type(e, k) IS NULL OR json_type(e, k) IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (json_type(e, k) = 'VARCHAR' AND regexp_matches(json_extract_string(e, k), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')) FOR k IN ['$.price', '$.amount', '$.mark_price', '$.index_price', '$.iv']]), false) THEN 'accepted' ELSE 'rejected' END
                WHEN feed = 'option_summary' THEN CASE WHEN coalesce(json_type(e, '$.instrument_name') = 'VARCHAR' AND (len(string_split(name, '-')) >= 4 AND string_split(name, '-')[-1] IN ('C', 'P') AND regexp_matches(string_split(name, '-')[-2], '^(\d+\.?\d*|\.\d+)$')) AND list_bool_and([json_type(e, k) IS NULL OR json_type(e, k) IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (json_type(e, k) = 'VARCHAR' AND regexp_matches(json_extract_string(e, k), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')) FOR k IN ['$.bid_price', '$.ask_price', '$.mid_price', '$.mark_price', '$.mark_iv', '$.underlying_price', '$.interest_rate', '$.open_interest', '$.volume', '$.volume_usd', '$.high', '$.low', '$.last', '$.price_change']]), false) THEN 'accepted' ELSE 'rejected' END
                WHEN feed = 'futures_summary' THEN CASE WHEN coalesce(list_bool_and([json_type(e, k) IS NULL OR json_type(e, k) IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (json_type(e, k) = 'VARCHAR' AND regexp_matches(json_extract_string(e, k), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')) FOR k IN ['$.bid_price', '$.ask_price', '$.mark_price', '$.last', '$.open_interest', '$.volume', '$.volume_usd', '$.high', '$.low', '$.price_change', '$.underlying_price', '$.estimated_delivery_price', '$.interest_rate']]), false) THEN 'accepted' ELSE 'rejected' END
                WHEN feed = 'instruments' THEN CASE WHEN coalesce(json_type(e, '$.instrument_name') = 'VARCHAR' AND name <> '' AND list_bool_and([json_type(e, k) IS NULL OR json_type(e, k) IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (json_type(e, k) = 'VARCHAR' AND regexp_matches(json_extract_string(e, k), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')) FOR k IN ['$.tick_size', '$.contract_size', '$.min_trade_amount', '$.strike']]), false) THEN 'accepted' ELSE 'rejected' END
                WHEN feed = 'option_ticker' THEN CASE WHEN coalesce((len(string_split(fallback_name, '-')) >= 4 AND string_split(fallback_name, '-')[-1] IN ('C', 'P') AND regexp_matches(string_split(fallback_name, '-')[-2], '^(\d+\.?\d*|\.\d+)$')) AND list_bool_and([json_type(e, k) IS NULL OR json_type(e, k) IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (json_type(e, k) = 'VARCHAR' AND regexp_matches(json_extract_string(e, k), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')) FOR k IN ['$.bid_price', '$.ask_price', '$.best_bid_price', '$.best_ask_price', '$.best_bid_amount', '$.best_ask_amount', '$.bid_iv', '$.ask_iv', '$.mark_iv', '$.mark_price', '$.last_price', '$.underlying_price', '$.index_price', '$.interest_rate', '$.open_interest', '$.stats.volume', '$.stats.volume_usd', '$.stats.high', '$.stats.low', '$.stats.price_change', '$.greeks.delta', '$.greeks.gamma', '$.greeks.theta', '$.greeks.vega', '$.greeks.rho']]), false) THEN 'accepted' ELSE 'rejected' END
                WHEN feed = 'option_book' THEN CASE WHEN coalesce((len(string_split(fallback_name, '-')) >= 4 AND string_split(fallback_name, '-')[-1] IN ('C', 'P') AND regexp_matches(string_split(fallback_name, '-')[-2], '^(\d+\.?\d*|\.\d+)$')) AND json_type(e, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') AND list_bool_and([json_type(e, k) IS NULL OR json_type(e, k) IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (json_type(e, k) = 'VARCHAR' AND regexp_matches(json_extract_string(e, k), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')) FOR k IN ['$.best_bid_price', '$.best_ask_price', '$.best_bid_amount', '$.best_ask_amount', '$.mark_price', '$.index_price', '$.underlying_price', '$.interest_rate', '$.bid_iv', '$.ask_iv', '$.mark_iv', '$.open_interest', '$.last_price', '$.settlement_price', '$.min_price', '$.max_price', '$.stats.volume', '$.stats.volume_usd', '$.stats.high', '$.stats.low', '$.stats.price_change', '$.greeks.delta', '$.greeks.gamma', '$.greeks.theta', '$.greeks.vega', '$.greeks.rho']]), false) THEN 'accepted' ELSE 'rejected' END
                WHEN feed = 'perp_book' THEN CASE WHEN coalesce(json_type(e, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') AND (json_type(e, '$.bids') = 'ARRAY' AND coalesce(list_bool_and([(json_type(l) = 'ARRAY' AND json_array_length(l) >= 2 AND (json_type(l->0) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (json_type(l->0) = 'VARCHAR' AND regexp_matches(json_extract_string(l->0, '$'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'))) AND (json_type(l->1) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (json_type(l->1) = 'VARCHAR' AND regexp_matches(json_extract_string(l->1, '$'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')))) FOR l IN json_extract(e, '$.bids[*]')]), true)) AND (json_type(e, '$.asks') = 'ARRAY' AND coalesce(list_bool_and([(json_type(l) = 'ARRAY' AND json_array_length(l) >= 2 AND (json_type(l->0) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (json_type(l->0) = 'VARCHAR' AND regexp_matches(json_extract_string(l->0, '$'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'))) AND (json_type(l->1) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (json_type(l->1) = 'VARCHAR' AND regexp_matches(json_extract_string(l->1, '$'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')))) FOR l IN json_extract(e, '$.asks[*]')]), true)) AND list_bool_and([json_type(e, k) IS NULL OR json_type(e, k) IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (json_type(e, k) = 'VARCHAR' AND regexp_matches(json_extract_string(e, k), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')) FOR k IN ['$.mark_price', '$.index_price', '$.open_interest', '$.funding_8h', '$.current_funding']]), false) THEN 'accepted' ELSE 'rejected' END
                WHEN feed = 'index_price' THEN CASE WHEN coalesce(json_type(e, '$.index_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) THEN 'accepted' ELSE 'rejected' END
                WHEN feed = 'vol_candles' THEN CASE WHEN coalesce(json_array_length(e) >= 5 AND json_type(e, '$[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') AND (json_type(e->1) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (json_type(e->1) = 'VARCHAR' AND regexp_matches(json_extract_string(e->1, '$'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'))) AND (json_type(e->2) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (json_type(e->2) = 'VARCHAR' AND regexp_matches(json_extract_string(e->2, '$'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'))) AND (json_type(e->3) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (json_type(e->3) = 'VARCHAR' AND regexp_matches(json_extract_string(e->3, '$'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'))) AND (json_type(e->4) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (json_type(e->4) = 'VARCHAR' AND regexp_matches(json_extract_string(e->4, '$'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'))), false) THEN 'accepted' ELSE 'rejected' END
           END AS outcome
    FROM named
), per_reply AS (
    SELECT reply_id, count(*) FILTER (WHERE outcome = 'accepted') AS accepted, count(*) FILTER (WHERE outcome = 'rejected') AS rejected
    FROM cls GROUP BY reply_id
)
SELECT run_started_at, feed, count(*) AS replies, count(*) FILTER (WHERE arr IS NULL) AS failed,
       CAST(coalesce(sum(accepted), 0) AS BIGINT) AS accepted, CAST(coalesce(sum(rejected), 0) AS BIGINT) AS rejected,
       CASE WHEN count(*) FILTER (WHERE arr IS NULL) = 0 AND coalesce(sum(rejected), 0) = 0 THEN 'complete' ELSE 'partial' END AS status
FROM env LEFT JOIN per_reply USING (reply_id)
GROUP BY run_started_at, feed
