WITH records AS (
    SELECT cycle_id || '/' || msg_key AS record_id, msg_value FROM ({{publish_feeds}})
),
{{message_rules}}
SELECT {{typed_columns}} FROM routed
