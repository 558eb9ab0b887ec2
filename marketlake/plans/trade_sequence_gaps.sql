WITH seqs AS (
    SELECT instrument_name, trade_sequence AS seq, count(DISTINCT trade_id) AS ids
    FROM (SELECT DISTINCT instrument_name, trade_id, trade_sequence FROM trade_tape
          WHERE trade_sequence IS NOT NULL)
    GROUP BY ALL
), steps AS (
    SELECT *, seq - lag(seq) OVER (PARTITION BY instrument_name ORDER BY seq) AS step FROM seqs
)
SELECT instrument_name, count(*) AS trades, min(seq) AS min_seq, max(seq) AS max_seq,
       count(*) FILTER (WHERE step > 1) AS gaps,
       coalesce(sum(step - 1) FILTER (WHERE step > 1), 0) AS missing,
       count(*) FILTER (WHERE ids > 1) AS conflicts
FROM steps GROUP BY instrument_name
