-- Batches whose latest ledger write is unfinished, with the partials they published.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY query_id, batch_id ORDER BY written_at DESC, entry_id DESC) AS rk
        FROM batch_ledger
    ) WHERE rk = 1
),
pub AS (SELECT query_id, batch_id, count(*) AS n FROM matrix_messages GROUP BY ALL)
SELECT c.query_id, c.batch_id, c.start_time, coalesce(p.n, 0) AS n_published
FROM cur c LEFT JOIN pub p USING (query_id, batch_id) WHERE c.end_time IS NULL
