-- The latest ledger write per run and batch (ties to the largest entry id).
SELECT query_id, batch_id, start_time, end_time, written_at, entry_id FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id, batch_id ORDER BY written_at DESC, entry_id DESC) AS rk
    FROM batch_ledger
) WHERE rk = 1
