-- The latest ledger write per run and batch, as readers of the stored ledger see it after all writes and compactions.
SELECT query_id, batch_id, w.start_time AS start_time, w.end_time AS end_time, w.written_at AS written_at, w.entry_id AS entry_id
FROM (SELECT query_id, batch_id, arg_max(b, (b.written_at, b.entry_id)) AS w FROM batch_ledger AS b GROUP BY query_id, batch_id)
