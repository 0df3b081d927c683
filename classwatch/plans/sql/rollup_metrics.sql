-- Kept partials merged into 300 s windows, then ACC, G, DP, CEN per class of each window.
WITH kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY query_id, batch_id, window_start ORDER BY msg_offset) AS rk
        FROM matrix_messages
    ) WHERE rk = 1
),
msgs AS (
    SELECT msg_offset, window_start, window_end, CASE WHEN coalesce(CASE WHEN json_valid(confusion_matrix) THEN json_type(confusion_matrix) = 'OBJECT' END, false) THEN confusion_matrix END AS txt,
           coalesce(CASE WHEN json_valid(confusion_matrix) THEN json_type(confusion_matrix) = 'OBJECT' END, false) AS ok FROM kept
),
outer_rows AS (
    SELECT msg_offset, window_start, window_end, txt, unnest(json_keys(txt)) AS true_label FROM msgs WHERE txt IS NOT NULL
),
outer_vals AS (
    SELECT *, json_extract(txt, '$."' || true_label || '"') AS inner_txt FROM outer_rows
),
inner_rows AS (
    SELECT msg_offset, window_start, window_end, true_label, inner_txt,
           unnest(CASE WHEN json_type(inner_txt) = 'OBJECT' THEN json_keys(inner_txt) ELSE [] END) AS prediction
    FROM outer_vals
),
inner_vals AS (
    SELECT *, json_extract(inner_txt, '$."' || prediction || '"') AS v FROM inner_rows
),
checked AS (
    SELECT *, coalesce(CASE WHEN json_type(v) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(v AS DOUBLE) >= 0 AND CAST(v AS DOUBLE) = floor(CAST(v AS DOUBLE)) END, false) AS good
    FROM inner_vals
),
bad AS (
    SELECT msg_offset FROM outer_vals WHERE json_type(inner_txt) <> 'OBJECT'
    UNION SELECT msg_offset FROM checked WHERE NOT good
),
usable AS (
    SELECT * FROM msgs WHERE ok AND msg_offset NOT IN (SELECT msg_offset FROM bad)
),
cells AS (
    SELECT msg_offset, window_start, window_end, true_label, prediction, CAST(CASE WHEN good THEN CAST(v AS DOUBLE) END AS BIGINT) AS n
    FROM checked WHERE msg_offset IN (SELECT msg_offset FROM usable)
),
merged AS (
    SELECT window_start, window_end, true_label, prediction, CAST(sum(n) AS BIGINT) AS n FROM cells GROUP BY ALL
),
coarse AS (
    SELECT time_bucket(INTERVAL 300 SECOND, timezone('UTC', window_start), TIMESTAMP '1970-01-01') AS window_start,
           time_bucket(INTERVAL 300 SECOND, timezone('UTC', window_start), TIMESTAMP '1970-01-01') + INTERVAL 300 SECOND AS window_end,
           true_label, prediction, CAST(sum(n) AS BIGINT) AS n
    FROM merged GROUP BY ALL
),
wclasses AS (
    SELECT DISTINCT window_start, window_end, true_label AS class_label FROM coarse
    UNION SELECT DISTINCT window_start, window_end, prediction FROM coarse
),
wpop AS (SELECT window_start, sum(n) AS POP, count(*) AS n_cells FROM coarse GROUP BY ALL),
wk AS (SELECT window_start, count(*) AS K FROM wclasses GROUP BY ALL),
wcounts AS (
    SELECT c.window_start, c.window_end, c.class_label,
           coalesce(sum(x.n) FILTER (WHERE x.true_label = c.class_label AND x.prediction = c.class_label), 0) AS TP,
           coalesce(sum(x.n) FILTER (WHERE x.true_label = c.class_label), 0) AS P,
           coalesce(sum(x.n) FILTER (WHERE x.prediction = c.class_label), 0) AS TOP,
           coalesce(sum(CASE WHEN x.n > 0 AND x.true_label <> x.prediction
                              AND (x.true_label = c.class_label OR x.prediction = c.class_label)
                             THEN x.n * ln(x.n) END), 0) AS OFF_NLN,
           coalesce(sum(x.n) FILTER (WHERE x.n > 0 AND x.true_label <> x.prediction
                              AND (x.true_label = c.class_label OR x.prediction = c.class_label)), 0) AS OFF_N,
           any_value(p.POP) AS POP, any_value(k.K) AS K
    FROM wclasses c JOIN wpop p USING (window_start) JOIN wk k USING (window_start)
    LEFT JOIN coarse x ON x.window_start = c.window_start
    GROUP BY c.window_start, c.window_end, c.class_label
),
wfull AS (
    SELECT *, P - TP AS FN, TOP - TP AS FP, POP - P - TOP + TP AS TN, POP - P AS N, POP - TOP AS TON FROM wcounts
)
SELECT window_start, window_end, class_label,
       (TP + TN) / POP AS ACC,
       CASE WHEN P > 0 AND TOP > 0 THEN sqrt((TP / TOP) * (TP / P)) END AS G,
       CASE WHEN TP > 0 AND FN > 0 AND FP > 0 AND TN > 0 THEN
         sqrt(3) / pi() * (log10((TP / P) / (1 - TP / P)) + log10((TN / N) / (1 - TN / N))) END AS DP,
       CASE WHEN P + TOP > 0 THEN
         CASE WHEN OFF_N = 0 THEN 0 ELSE (OFF_N * ln(P + TOP) - OFF_NLN) / ((P + TOP) * ln(2 * (greatest(K, 2) - 1))) END END AS CEN
FROM wfull
