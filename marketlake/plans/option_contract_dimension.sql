WITH names AS (SELECT DISTINCT upper(instrument_name) AS name FROM chain_quotes),
split AS (
    SELECT *, string_split(upper(name), '-') AS parts FROM names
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
)
SELECT name AS instrument_name, array_to_string(parts[1:len(parts) - 3], '-') AS underlying,
       expiry_date, strike, option_type
FROM contracts
