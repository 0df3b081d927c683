-- Distinct raw label texts with their normalized class key and message count.
WITH decoded_labels AS (
    SELECT msg_offset, msg_key, broker_ts, coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS ok,
           CASE WHEN coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) THEN json_extract_string(value, '$.id') END AS id,
           CASE WHEN coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) THEN json_extract_string(value, '$.true_label') END AS raw_label,
           CASE WHEN coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) THEN json_extract_string(value, '$.time_stamp') END AS ts_text
    FROM label_messages
)
SELECT raw_label, CASE WHEN regexp_replace(raw_label, '^\s+|\s+$', '', 'g') = '' THEN NULL
         WHEN regexp_full_match(regexp_replace(raw_label, '^\s+|\s+$', '', 'g'), '[+-]?\d+(\.0*)?') THEN
           CASE WHEN ltrim(regexp_extract(regexp_replace(raw_label, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+)', 1), '0') = '' THEN '0'
                WHEN starts_with(regexp_replace(raw_label, '^\s+|\s+$', '', 'g'), '-') THEN '-' || ltrim(regexp_extract(regexp_replace(raw_label, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+)', 1), '0')
                ELSE ltrim(regexp_extract(regexp_replace(raw_label, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+)', 1), '0') END
         ELSE regexp_replace(raw_label, '^\s+|\s+$', '', 'g') END AS class_label, count(*) AS n_messages
FROM decoded_labels WHERE raw_label IS NOT NULL GROUP BY raw_label
