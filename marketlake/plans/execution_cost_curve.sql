WITH one AS (
    SELECT *, replace(upper(trim(symbol)), '/', '') AS s, row_number() OVER () AS book
    FROM perp_books
    QUALIFY row_number() OVER (PARTITION BY symbol, depth, event_time ORDER BY ingested_at DESC, run_id DESC) = 1
), named AS (
    SELECT *, (bids[1].price + asks[1].price) / 2 AS mid,
           CASE WHEN s IN ('SOL', 'SOLUSDC', 'SOL-USDC', 'SOL_USDC', 'SOLUSDC-PERPETUAL', 'SOL-USDC-PERPETUAL')
                     THEN 'SOL_USDC-PERPETUAL'
                WHEN contains(s, '-') THEN s
                ELSE regexp_replace(s, '(PERPETUAL|USDT|USD)$', '') || '-PERPETUAL' END AS canonical
    FROM one WHERE 0 < bids[1].price AND bids[1].price < asks[1].price
), orders AS (
    SELECT n.book, n.canonical, n.event_time, n.mid, o.side, z.size, CASE o.side WHEN 'buy' THEN asks ELSE bids END AS levels
    FROM named n, (VALUES ('buy'), ('sell')) o(side), (VALUES (10.0::DOUBLE), (100.0), (1000.0)) z(size)
), levels AS (
    SELECT * EXCLUDE levels, generate_subscripts(levels, 1) AS place, unnest(levels) AS level FROM orders
), depth AS (
    SELECT *, sum(level.amount) OVER (PARTITION BY book, side, size ORDER BY place) AS reached
    FROM levels WHERE level.price IS NOT NULL AND level.amount > 0
), walked AS (
    SELECT book, side, size, max(reached) AS available,
           sum(level.price * greatest(0, least(level.amount, size - (reached - level.amount)))) AS paid
    FROM depth GROUP BY ALL
), cost AS (
    SELECT o.*, coalesce(available >= o.size, false) AS is_filled,
           CASE WHEN available >= o.size
                THEN (paid / o.size / mid - 1) * 10000 * CASE o.side WHEN 'buy' THEN 1 ELSE -1 END END AS bps
    FROM orders o LEFT JOIN walked w ON w.book = o.book AND w.side = o.side AND w.size = o.size
)
SELECT canonical AS symbol, date_trunc('hour', event_time) AS hour, side, size, count(*) AS books,
       count(*) FILTER (WHERE is_filled) AS filled, avg(bps) AS avg_cost_bps, max(bps) AS max_cost_bps
FROM cost GROUP BY ALL
