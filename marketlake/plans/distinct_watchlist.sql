WITH items AS (
    SELECT list_id, list_kind, updated_at,
           unnest(regexp_split_to_array(coalesce(entries, ''), '[,\s\x{00A0}\x{2000}-\x{200B}\x{3000}]+')) AS item
    FROM watchlists
), cased AS (
    SELECT list_id, list_kind, updated_at,
           CASE WHEN list_kind IN ('instruments', 'perps', 'currencies') THEN upper(trim(item))
                WHEN list_kind IN ('indexes', 'kinds') THEN lower(trim(item)) ELSE trim(item) END AS symbol
    FROM items
)
SELECT list_kind, symbol, count(DISTINCT list_id) AS lists, min(updated_at) AS first_updated
FROM cased WHERE symbol <> '' GROUP BY ALL
