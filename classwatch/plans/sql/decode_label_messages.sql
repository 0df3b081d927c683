-- Every label message decoded into the label schema; malformed ones as rows of nulls.
WITH decoded_labels AS (
    SELECT msg_offset, msg_key, broker_ts, coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS ok,
           CASE WHEN coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) THEN json_extract_string(value, '$.id') END AS id,
           CASE WHEN coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) THEN json_extract_string(value, '$.true_label') END AS raw_label,
           CASE WHEN coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) THEN json_extract_string(value, '$.time_stamp') END AS ts_text
    FROM label_messages
)
SELECT msg_offset, id, raw_label AS true_label, CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
         THEN TRY_CAST(replace(regexp_replace(ts_text, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS time_stamp FROM decoded_labels
