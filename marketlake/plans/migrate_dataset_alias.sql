-- Perpetual book rows folded into the current dataset: current rows beat legacy ones, then latest ingest.
SELECT symbol, depth, event_time, ingested_at, mark_price, dataset_type <> 'perps_l2_snapshot_1m' AS from_legacy
FROM perp_books
WHERE dataset_type IN ('perps_l2_snapshot_1m', 'l2_snapshot', 'perp_l2_snapshot')
QUALIFY row_number() OVER (PARTITION BY symbol, depth, event_time
                           ORDER BY dataset_type = 'perps_l2_snapshot_1m' DESC, ingested_at DESC) = 1
