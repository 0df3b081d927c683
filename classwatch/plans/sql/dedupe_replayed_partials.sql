-- One copy (smallest offset) of each partial per run, batch and window.
WITH kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY query_id, batch_id, window_start ORDER BY msg_offset) AS rk
        FROM matrix_messages
    ) WHERE rk = 1
)
SELECT query_id, batch_id, window_start, window_end, msg_offset, confusion_matrix FROM kept
