-- Macro and micro averages of recall, precision and F1, class-averaged ROC areas and class balance accuracy.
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
rates AS (
    SELECT *, CASE WHEN P > 0 THEN TP / P END AS tpr, CASE WHEN N > 0 THEN TN / N END AS tnr,
              CASE WHEN TOP > 0 THEN TP / TOP END AS ppv, CASE WHEN TON > 0 THEN TN / TON END AS npv,
              (TP + TN) / POP AS acc, P / POP AS pre
    FROM full_counts
),
per AS (
    SELECT *, CASE WHEN 2 * TP + FP + FN > 0 THEN 2 * TP / (2 * TP + FP + FN) END AS f1,
              (tpr + tnr) / 2 AS auc, ppv + tpr - 1 AS icsi,
              CASE WHEN greatest(P, TOP) > 0 THEN TP / greatest(P, TOP) END AS bb
    FROM rates
),
agg AS (
    SELECT msg_offset, window_start, window_end, count(*) AS K,
           CASE WHEN count(tpr) = count(*) THEN avg(tpr) END AS TPR_Macro,
           CASE WHEN count(ppv) = count(*) THEN avg(ppv) END AS PPV_Macro,
           CASE WHEN count(f1) = count(*) THEN avg(f1) END AS F1_Macro,
           CASE WHEN count(auc) = count(*) THEN avg(auc) END AS AUNU,
           CASE WHEN count(icsi) = count(*) THEN avg(icsi) END AS CSI,
           CASE WHEN count(bb) = count(*) THEN avg(bb) END AS CBA,
           CASE WHEN count(auc) = count(*) THEN sum(pre * auc) END AS AUNP,
           CASE WHEN sum(P) > 0 THEN sum(TP) / sum(P) END AS TPR_Micro,
           CASE WHEN sum(TOP) > 0 THEN sum(TP) / sum(TOP) END AS PPV_Micro
    FROM per GROUP BY ALL
)
SELECT msg_offset, window_start, window_end, TPR_Macro, PPV_Macro, F1_Macro, AUNU, CSI, CBA, AUNP, TPR_Micro, PPV_Micro,
       CASE WHEN PPV_Micro + TPR_Micro <> 0 THEN 2 * PPV_Micro * TPR_Micro / (PPV_Micro + TPR_Micro) END AS F1_Micro
FROM agg
