-- Currency watchlists expanded into trade request scopes (currency x kind).
WITH items AS (
    SELECT DISTINCT list_id, upper(trim(item)) AS currency
    FROM (SELECT list_id, unnest(regexp_split_to_array(entries, '[,\s\x{00A0}\x{2000}-\x{200B}\x{3000}\x{202F}\x{205F}\x{1680}\x{0085}]+')) AS item
          FROM watchlists WHERE list_kind = 'currencies' AND entries IS NOT NULL)
    WHERE trim(item) <> ''
)
SELECT list_id, currency, kind,
       CASE currency WHEN 'BTC' THEN 'BTC' WHEN 'ETH' THEN 'ETH' WHEN 'SOL' THEN 'USDC' END AS endpoint_currency,
       CASE currency WHEN 'BTC' THEN 'BTC-' WHEN 'ETH' THEN 'ETH-' WHEN 'SOL' THEN 'SOL_USDC-' END AS prefix,
       CASE WHEN currency NOT IN ('BTC', 'ETH', 'SOL') THEN 'unsupported currency' END AS error
FROM items, (VALUES ('option'), ('future')) k(kind)
