-- Cells of every partial-matrix message whose matrix text is usable.
WITH msgs AS (
    SELECT msg_offset, window_start, window_end, CASE WHEN coalesce(CASE WHEN json_valid(confusion_matrix) THEN json_type(confusion_matrix) = 'OBJECT' END, false) THEN confusion_matrix END AS txt,
           coalesce(CASE WHEN json_valid(confusion_matrix) THEN json_type(confusion_matrix) = 'OBJECT' END, false) AS ok FROM matrix_messages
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
)
SELECT msg_offset, window_start, window_end, true_label, prediction, n FROM cells
