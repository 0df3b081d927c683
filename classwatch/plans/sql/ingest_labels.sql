-- Clean labels: decoded, normalized, rows with any null field dropped.
WITH decoded_labels AS (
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
)
SELECT msg_offset, id, true_label, time_stamp FROM clean_labels
