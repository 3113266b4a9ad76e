WITH {{topic_messages}}
SELECT {{typed_columns}}
FROM routed
QUALIFY row_number() OVER (PARTITION BY tag, coalesce(millis, 0), coalesce(data, '')) = 1
