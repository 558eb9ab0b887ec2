WITH split AS (
    SELECT *, string_split(upper(instrument_name), '-') AS parts FROM chain_quotes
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
), exp AS (
    SELECT * FROM parsed
), marked AS (
    SELECT q.*, e.expiry_date
    FROM chain_quotes q
    LEFT JOIN (SELECT DISTINCT instrument_name, expiry_date FROM exp) e USING (instrument_name)
)
SELECT currency, snapshot_time, count(*) AS rows, count(DISTINCT instrument_name) AS names,
       count(*) - count(DISTINCT instrument_name) AS repeated,
       count(*) FILTER (WHERE bid_price IS NULL) AS no_bid,
       count(*) FILTER (WHERE ask_price IS NULL) AS no_ask,
       count(*) FILTER (WHERE bid_price = 0 AND ask_price = 0) AS zero_quote,
       count(*) FILTER (WHERE underlying_price IS NULL OR underlying_price <= 0) AS bad_underlying,
       count(*) FILTER (WHERE expiry_date < CAST(snapshot_time AS DATE)) AS expired
FROM marked GROUP BY currency, snapshot_time
