-- For each true label, the hour that best splits its outcomes into two accuracies, by trying every split.
WITH decoded_samples AS (
    SELECT msg_offset, msg_key, broker_ts, value, coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS ok,
           CASE WHEN coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) THEN json_extract_string(value, '$.id') END AS id,
           CASE WHEN coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) THEN json_extract_string(value, '$."Alcohol"') END AS "Alcohol",
           CASE WHEN coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) THEN json_extract_string(value, '$."Malic.acid"') END AS "Malic.acid",
           CASE WHEN coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) THEN json_extract_string(value, '$."Ash"') END AS "Ash",
           CASE WHEN coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) THEN json_extract_string(value, '$."Acl"') END AS "Acl",
           CASE WHEN coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) THEN json_extract_string(value, '$."Mg"') END AS "Mg",
           CASE WHEN coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) THEN json_extract_string(value, '$."Phenols"') END AS "Phenols",
           CASE WHEN coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) THEN json_extract_string(value, '$."Flavanoids"') END AS "Flavanoids",
           CASE WHEN coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) THEN json_extract_string(value, '$."Nonflavanoid.phenols"') END AS "Nonflavanoid.phenols",
           CASE WHEN coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) THEN json_extract_string(value, '$."Proanth"') END AS "Proanth",
           CASE WHEN coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) THEN json_extract_string(value, '$."Color.int"') END AS "Color.int",
           CASE WHEN coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) THEN json_extract_string(value, '$."Hue"') END AS "Hue",
           CASE WHEN coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) THEN json_extract_string(value, '$."OD"') END AS "OD",
           CASE WHEN coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) THEN json_extract_string(value, '$."Proline"') END AS "Proline",
           CASE WHEN coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) THEN json_extract_string(value, '$.time_stamp') END AS ts_text
    FROM sample_messages
),
typed_samples AS (
    SELECT msg_offset, msg_key, broker_ts, value, ok, id,
           CASE WHEN regexp_full_match(regexp_replace("Alcohol", '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(regexp_replace("Alcohol", '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "Alcohol",
           CASE WHEN regexp_full_match(regexp_replace("Malic.acid", '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(regexp_replace("Malic.acid", '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "Malic.acid",
           CASE WHEN regexp_full_match(regexp_replace("Ash", '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(regexp_replace("Ash", '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "Ash",
           CASE WHEN regexp_full_match(regexp_replace("Acl", '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(regexp_replace("Acl", '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "Acl",
           CASE WHEN regexp_full_match(regexp_replace("Mg", '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(regexp_replace("Mg", '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "Mg",
           CASE WHEN regexp_full_match(regexp_replace("Phenols", '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(regexp_replace("Phenols", '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "Phenols",
           CASE WHEN regexp_full_match(regexp_replace("Flavanoids", '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(regexp_replace("Flavanoids", '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "Flavanoids",
           CASE WHEN regexp_full_match(regexp_replace("Nonflavanoid.phenols", '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(regexp_replace("Nonflavanoid.phenols", '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "Nonflavanoid.phenols",
           CASE WHEN regexp_full_match(regexp_replace("Proanth", '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(regexp_replace("Proanth", '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "Proanth",
           CASE WHEN regexp_full_match(regexp_replace("Color.int", '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(regexp_replace("Color.int", '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "Color.int",
           CASE WHEN regexp_full_match(regexp_replace("Hue", '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(regexp_replace("Hue", '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "Hue",
           CASE WHEN regexp_full_match(regexp_replace("OD", '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(regexp_replace("OD", '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "OD",
           CASE WHEN regexp_full_match(regexp_replace("Proline", '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(regexp_replace("Proline", '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "Proline",
           CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
         THEN TRY_CAST(replace(regexp_replace(ts_text, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS time_stamp
    FROM decoded_samples
),
clean_samples AS (
    SELECT * FROM typed_samples WHERE "id" IS NOT NULL AND "Alcohol" IS NOT NULL AND "Malic.acid" IS NOT NULL AND "Ash" IS NOT NULL AND "Acl" IS NOT NULL AND "Mg" IS NOT NULL AND "Phenols" IS NOT NULL AND "Flavanoids" IS NOT NULL AND "Nonflavanoid.phenols" IS NOT NULL AND "Proanth" IS NOT NULL AND "Color.int" IS NOT NULL AND "Hue" IS NOT NULL AND "OD" IS NOT NULL AND "Proline" IS NOT NULL AND "time_stamp" IS NOT NULL
),
decoded_labels AS (
    SELECT msg_offset, msg_key, broker_ts, coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS ok,
           CASE WHEN coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) THEN json_extract_string(value, '$.id') END AS id,
           CASE WHEN coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) THEN json_extract_string(value, '$.true_label') END AS raw_label,
           CASE WHEN coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) THEN json_extract_string(value, '$.time_stamp') END AS ts_text
    FROM label_messages
),
typed_labels AS (
    SELECT msg_offset, msg_key, broker_ts, ok, id, CASE WHEN regexp_replace(raw_label, '^\s+|\s+$', '', 'g') = '' THEN NULL
         WHEN regexp_full_match(regexp_replace(raw_label, '^\s+|\s+$', '', 'g'), '[+-]?\d+(\.0*)?') THEN
           CASE WHEN ltrim(regexp_extract(regexp_replace(raw_label, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+)', 1), '0') = '' THEN '0'
                WHEN starts_with(regexp_replace(raw_label, '^\s+|\s+$', '', 'g'), '-') THEN '-' || ltrim(regexp_extract(regexp_replace(raw_label, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+)', 1), '0')
                ELSE ltrim(regexp_extract(regexp_replace(raw_label, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+)', 1), '0') END
         ELSE regexp_replace(raw_label, '^\s+|\s+$', '', 'g') END AS true_label, CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
         THEN TRY_CAST(replace(regexp_replace(ts_text, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS time_stamp
    FROM decoded_labels
),
clean_labels AS (
    SELECT msg_offset, id, true_label, time_stamp FROM typed_labels
    WHERE id IS NOT NULL AND true_label IS NOT NULL AND time_stamp IS NOT NULL
),
class_scores AS (
    SELECT s.msg_offset, w.class_label,
           sum(CASE w.feature WHEN '(intercept)' THEN w.weight
                 WHEN 'Alcohol' THEN w.weight * s."Alcohol"
                 WHEN 'Malic.acid' THEN w.weight * s."Malic.acid"
                 WHEN 'Ash' THEN w.weight * s."Ash"
                 WHEN 'Acl' THEN w.weight * s."Acl"
                 WHEN 'Mg' THEN w.weight * s."Mg"
                 WHEN 'Phenols' THEN w.weight * s."Phenols"
                 WHEN 'Flavanoids' THEN w.weight * s."Flavanoids"
                 WHEN 'Nonflavanoid.phenols' THEN w.weight * s."Nonflavanoid.phenols"
                 WHEN 'Proanth' THEN w.weight * s."Proanth"
                 WHEN 'Color.int' THEN w.weight * s."Color.int"
                 WHEN 'Hue' THEN w.weight * s."Hue"
                 WHEN 'OD' THEN w.weight * s."OD"
                 WHEN 'Proline' THEN w.weight * s."Proline" END) AS score
    FROM clean_samples s JOIN model_coefficients w ON w.model_id = 'wine-sgd-v1'
    GROUP BY s.msg_offset, w.class_label
),
best AS (
    SELECT msg_offset, class_label AS prediction, score FROM (
        SELECT *, row_number() OVER (PARTITION BY msg_offset ORDER BY score DESC, class_label) AS rk FROM class_scores
    ) WHERE rk = 1
),
scored AS (
    SELECT s.*, b.prediction, b.score FROM clean_samples s JOIN best b USING (msg_offset)
),
pairs AS (
    SELECT s.msg_offset AS sample_offset, l.msg_offset AS label_offset, s.id, s.time_stamp,
           l.time_stamp AS label_time, l.true_label, s.prediction, s.msg_key
    FROM scored s JOIN clean_labels l
      ON s.id = l.id AND l.time_stamp >= s.time_stamp AND l.time_stamp <= s.time_stamp + INTERVAL 10 SECOND
),
graded AS (
    SELECT true_label, time_stamp, date_trunc('hour', time_stamp) AS hour, CAST(prediction = true_label AS INT) AS ok FROM pairs
),
sides AS (
    SELECT h.true_label, h.hour, o.time_stamp >= h.hour AS later, count(*) AS n, sum(o.ok) AS k
    FROM (SELECT DISTINCT true_label, hour FROM graded) h JOIN graded o USING (true_label) GROUP BY ALL
),
fits AS (
    SELECT *, CASE WHEN k > 0 THEN k * ln(k / n) ELSE 0 END + CASE WHEN n > k THEN (n - k) * ln((n - k) / n) ELSE 0 END AS fit FROM sides
),
splits AS (
    SELECT true_label, hour, sum(fit) AS fit,
           sum(n) FILTER (WHERE NOT later) AS n1, sum(k) FILTER (WHERE NOT later) AS k1, sum(n) AS n, sum(k) AS k
    FROM fits GROUP BY true_label, hour
),
gains AS (
    SELECT *, CASE WHEN n1 IS NULL THEN 0 ELSE
        fit - CASE WHEN k > 0 THEN k * ln(k / n) ELSE 0 END - CASE WHEN n > k THEN (n - k) * ln((n - k) / n) ELSE 0 END END AS gain FROM splits
),
tops AS (
    SELECT true_label, max(gain) AS top FROM gains GROUP BY true_label
),
chosen AS (
    SELECT g.*, top > 1e-9 AS changed FROM gains g JOIN tops USING (true_label) WHERE gain >= top - 1e-9
    QUALIFY row_number() OVER (PARTITION BY true_label ORDER BY hour) = 1
)
SELECT true_label, CASE WHEN changed THEN hour END AS changed_at, CAST(CASE WHEN changed THEN n1 ELSE n END AS BIGINT) AS n_before,
       CASE WHEN changed THEN k1 / n1 ELSE k / n END AS accuracy_before, CAST(CASE WHEN changed THEN n - n1 ELSE 0 END AS BIGINT) AS n_after,
       CASE WHEN changed THEN (k - k1) / (n - n1) END AS accuracy_after, CASE WHEN changed THEN gain ELSE 0 END AS gain
FROM chosen
