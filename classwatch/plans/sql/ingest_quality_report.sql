-- Daily received, malformed, incomplete and kept counts per topic.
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
status AS (
    SELECT 'samples' AS topic, broker_ts, CASE WHEN NOT ok THEN 'invalid_json'
           WHEN "id" IS NOT NULL AND "Alcohol" IS NOT NULL AND "Malic.acid" IS NOT NULL AND "Ash" IS NOT NULL AND "Acl" IS NOT NULL AND "Mg" IS NOT NULL AND "Phenols" IS NOT NULL AND "Flavanoids" IS NOT NULL AND "Nonflavanoid.phenols" IS NOT NULL AND "Proanth" IS NOT NULL AND "Color.int" IS NOT NULL AND "Hue" IS NOT NULL AND "OD" IS NOT NULL AND "Proline" IS NOT NULL AND "time_stamp" IS NOT NULL THEN 'kept' ELSE 'incomplete' END AS status FROM typed_samples
    UNION ALL
    SELECT 'labels', broker_ts, CASE WHEN NOT ok THEN 'invalid_json'
           WHEN id IS NOT NULL AND true_label IS NOT NULL AND time_stamp IS NOT NULL THEN 'kept' ELSE 'incomplete' END
    FROM typed_labels
)
SELECT topic, CAST(timezone('UTC', broker_ts) AS DATE) AS day, count(*) AS n_messages,
       count(*) FILTER (WHERE status = 'invalid_json') AS n_invalid_json,
       count(*) FILTER (WHERE status = 'incomplete') AS n_incomplete,
       count(*) FILTER (WHERE status = 'kept') AS n_kept,
       count(*) FILTER (WHERE status = 'kept') / count(*) AS kept_share
FROM status GROUP BY ALL
