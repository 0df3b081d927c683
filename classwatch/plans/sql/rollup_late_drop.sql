-- Partials a zero-delay 300 s rollup drops when messages arrive one per trigger.
WITH wm AS (
    SELECT msg_offset, window_start,
           timezone('UTC', max(window_start) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS seen
    FROM matrix_messages
)
SELECT msg_offset,
       time_bucket(INTERVAL 300 SECOND, timezone('UTC', window_start), TIMESTAMP '1970-01-01') AS coarse_start,
       coalesce(time_bucket(INTERVAL 300 SECOND, timezone('UTC', window_start), TIMESTAMP '1970-01-01') + INTERVAL 300 SECOND <= seen, false) AS dropped
FROM wm
