-- Adjusted Rand index between true and predicted partitions of every coarse matrix message.
WITH msgs AS (
    SELECT msg_offset, window_start, window_end, CASE WHEN coalesce(CASE WHEN json_valid(confusion_matrix) THEN json_type(confusion_matrix) = 'OBJECT' END, false) THEN confusion_matrix END AS txt,
           coalesce(CASE WHEN json_valid(confusion_matrix) THEN json_type(confusion_matrix) = 'OBJECT' END, false) AS ok FROM rollup_messages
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
classes AS (
    SELECT DISTINCT msg_offset, window_start, window_end, true_label AS class_label FROM outer_rows WHERE msg_offset IN (SELECT msg_offset FROM usable)
    UNION SELECT DISTINCT msg_offset, window_start, window_end, prediction FROM inner_rows WHERE msg_offset IN (SELECT msg_offset FROM usable)
),
with_cells AS (SELECT DISTINCT msg_offset FROM cells),
pop AS (SELECT msg_offset, CAST(sum(n) AS BIGINT) AS POP FROM cells GROUP BY ALL),
counts AS (
    SELECT c.msg_offset, c.window_start, c.window_end, c.class_label,
           CAST(coalesce(sum(x.n) FILTER (WHERE x.true_label = c.class_label AND x.prediction = c.class_label), 0) AS BIGINT) AS TP,
           CAST(coalesce(sum(x.n) FILTER (WHERE x.true_label = c.class_label), 0) AS BIGINT) AS P,
           CAST(coalesce(sum(x.n) FILTER (WHERE x.prediction = c.class_label), 0) AS BIGINT) AS TOP,
           any_value(p.POP) AS POP
    FROM classes c JOIN with_cells USING (msg_offset) JOIN pop p USING (msg_offset)
    LEFT JOIN cells x ON x.msg_offset = c.msg_offset
    GROUP BY c.msg_offset, c.window_start, c.window_end, c.class_label
),
full_counts AS (
    SELECT *, P - TP AS FN, TOP - TP AS FP, POP - P - TOP + TP AS TN, POP - P AS N, POP - TOP AS TON FROM counts
),
s AS (SELECT msg_offset, sum(CAST(n AS DOUBLE) * (n - 1) / 2) AS s FROM cells GROUP BY ALL),
ab AS (
    SELECT msg_offset, window_start, window_end, sum(CAST(P AS DOUBLE) * (P - 1) / 2) AS a,
           sum(CAST(TOP AS DOUBLE) * (TOP - 1) / 2) AS b, CAST(any_value(POP) AS DOUBLE) * (any_value(POP) - 1) / 2 AS cp
    FROM full_counts GROUP BY ALL
),
e AS (SELECT ab.*, s.s, CASE WHEN cp <> 0 THEN a * b / cp END AS ex FROM ab JOIN s USING (msg_offset))
SELECT msg_offset, window_start, window_end, CASE WHEN (a + b) / 2 - ex <> 0 THEN (s - ex) / ((a + b) / 2 - ex) END AS ARI
FROM e
