WITH quarantined AS ({{bad_records}}),
-- Of a repeated name the last counts, so the broker's time is added at the end of the message.
records AS (
    SELECT
        record_id,
        regexp_replace(quarantined.msg_value, '\}\s*$', '') || ',"timestamp":'
            || epoch_ms(date_trunc('millisecond', append_time)) || '}' AS msg_value
    FROM quarantined JOIN topic_records USING (record_id)
    WHERE reason IN ('missing_timestamp', 'time_out_of_range')
),
{{message_rules}},
recovered AS (SELECT record_id, {{typed_columns}} FROM routed)
SELECT
    record_id,
    quarantined.reason AS first_reason,
    CASE WHEN verdict IS NULL THEN quarantined.reason ELSE messages.reason END AS open_reason,
    recovered.* EXCLUDE (record_id)
FROM quarantined LEFT JOIN messages USING (record_id) LEFT JOIN recovered USING (record_id)
