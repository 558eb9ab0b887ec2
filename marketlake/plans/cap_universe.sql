-- First 20 contracts of each currency's selected universe per chain capture.
WITH RECURSIVE once AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY currency, snapshot_time, instrument_name
                                     ORDER BY ingested_at DESC, open_interest DESC NULLS LAST) AS rn
        FROM chain_quotes)
    WHERE rn = 1
),
split AS (
    SELECT *, string_split(upper(instrument_name), '-') AS parts FROM once
), pieces AS (
    SELECT *, parts[len(parts) - 2] AS e_txt, parts[len(parts) - 1] AS k_txt, parts[len(parts)] AS side_txt,
           regexp_extract(parts[len(parts) - 2], '^(\d{1,2})([A-Z]{3})(\d{2})$', 2) AS mon
    FROM split WHERE len(parts) >= 4
), parsed AS (
    SELECT *,
           CASE WHEN length(mon) = 3 AND strpos('JANFEBMARAPRMAYJUNJULAUGSEPOCTNOVDEC', mon) % 3 = 1
                THEN TRY_CAST(printf('20%s-%02d-%02d',
                         regexp_extract(e_txt, '^(\d{1,2})([A-Z]{3})(\d{2})$', 3),
                         (strpos('JANFEBMARAPRMAYJUNJULAUGSEPOCTNOVDEC', mon) + 2) // 3,
                         TRY_CAST(regexp_extract(e_txt, '^(\d{1,2})([A-Z]{3})(\d{2})$', 1) AS INTEGER)) AS DATE)
           END AS expiry_date,
           CASE WHEN regexp_matches(k_txt, '^(\d+\.?\d*|\.\d+)$') THEN CAST(k_txt AS DOUBLE) END AS strike,
           CASE side_txt WHEN 'C' THEN 'call' WHEN 'P' THEN 'put' END AS option_type
    FROM pieces
), contracts AS (
    SELECT * FROM parsed WHERE expiry_date IS NOT NULL AND strike IS NOT NULL AND option_type IS NOT NULL
),
cands AS (
    SELECT *, CAST(expiry_date - CAST(snapshot_time AS DATE) AS BIGINT) AS tenor_days, strike / underlying_price AS moneyness
    FROM contracts
    WHERE expiry_date - CAST(snapshot_time AS DATE) >= 0 AND underlying_price > 0
      AND ((ask_price > 0 AND (bid_price IS NULL OR bid_price >= 0)) OR mark_price > 0)
),
scored AS (
    SELECT *,
           CASE WHEN bid_price IS NOT NULL AND ask_price IS NOT NULL AND ask_price > 0 THEN 1.0 ELSE 0.0 END AS bonus,
           CASE WHEN bid_price IS NOT NULL AND ask_price IS NOT NULL AND ask_price > 0 AND (bid_price + ask_price) / 2 > 0
                THEN greatest(0.0, (ask_price - bid_price) / ((bid_price + ask_price) / 2)) ELSE 0.0 END AS penalty
    FROM cands
), scored2 AS (
    SELECT *, coalesce(open_interest, 0.0) + coalesce(volume, 0.0) + coalesce(volume_usd, 0.0) / 10000 + bonus - penalty AS score
    FROM scored
), tt AS (
    SELECT * FROM (VALUES (1, 1), (2, 2), (3, 7), (4, 14), (5, 30), (6, 60)) x(ti, t)
), mm AS (
    SELECT * FROM (VALUES (1, 0.90::DOUBLE), (2, 0.95::DOUBLE), (3, 1.00::DOUBLE), (4, 1.05::DOUBLE), (5, 1.10::DOUBLE)) x(mi, m)
), ss AS (
    SELECT * FROM (VALUES (1, 'call'), (2, 'put')) x(si, s)
), visits AS (
    SELECT row_number() OVER (ORDER BY mi, si, ti) AS v, 1 AS pass, t, m, s FROM tt, mm, ss
    UNION ALL
    SELECT 60 + row_number() OVER (ORDER BY ti, mi, si) AS v, 2 AS pass, t, m, s FROM tt, mm, ss
), sel AS (
    SELECT currency, snapshot_time, 0 AS v, CAST([] AS VARCHAR[]) AS chosen, CAST([] AS INTEGER[]) AS passes
    FROM (SELECT DISTINCT currency, snapshot_time FROM scored2)
    UNION ALL
    SELECT currency, snapshot_time, v, chosen, passes FROM (
        SELECT s.currency, s.snapshot_time, s.v + 1 AS v,
               CASE WHEN c.instrument_name IS NOT NULL AND len(s.chosen) < 60 THEN list_append(s.chosen, c.instrument_name) ELSE s.chosen END AS chosen,
               CASE WHEN c.instrument_name IS NOT NULL AND len(s.chosen) < 60 THEN list_append(s.passes, vt.pass) ELSE s.passes END AS passes,
               row_number() OVER (PARTITION BY s.currency, s.snapshot_time
                                  ORDER BY c.instrument_name IS NULL, abs(c.tenor_days - vt.t), abs(c.moneyness - vt.m), -c.score,
                                           c.expiry_date, c.strike, c.instrument_name) AS rn
        FROM sel s
        JOIN visits vt ON vt.v = s.v + 1
        LEFT JOIN scored2 c ON c.currency = s.currency AND c.snapshot_time = s.snapshot_time AND c.option_type = vt.s
                           AND NOT list_contains(s.chosen, c.instrument_name)
        WHERE s.v < 120
    ) WHERE rn = 1
), final AS (
    SELECT * FROM sel WHERE v = 120
), grid AS (
    SELECT currency, snapshot_time, unnest(chosen) AS instrument_name, unnest(passes) AS pass, unnest(range(1, len(chosen) + 1)) AS rank
    FROM final
), rest AS (
    SELECT c.currency, c.snapshot_time, c.instrument_name, 3 AS pass,
           len(f.chosen) + row_number() OVER (PARTITION BY c.currency, c.snapshot_time
                                              ORDER BY c.score DESC, c.expiry_date, c.strike, c.option_type, c.instrument_name) AS rank
    FROM scored2 c JOIN final f ON c.currency = f.currency AND c.snapshot_time = f.snapshot_time
    WHERE NOT list_contains(f.chosen, c.instrument_name)
), uni AS (
    SELECT currency, snapshot_time, CAST(rank AS BIGINT) AS rank, instrument_name, CAST(pass AS BIGINT) AS pass
    FROM (SELECT currency, snapshot_time, rank, instrument_name, pass FROM grid
          UNION ALL
          SELECT currency, snapshot_time, rank, instrument_name, pass FROM rest)
    WHERE rank <= 60
    
)
SELECT snapshot_time, currency AS universe_group, rank, instrument_name FROM uni WHERE rank <= 20
