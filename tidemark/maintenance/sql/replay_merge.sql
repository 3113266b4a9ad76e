WITH {{topic_messages}},
stored AS ({{stored_rows}}),
missing AS (
    SELECT source AS feed, {{typed_columns}} FROM routed
    EXCEPT
    SELECT feed, {{typed_columns}} FROM stored
)
SELECT {{typed_columns}}, false AS inserted FROM stored
UNION ALL
SELECT {{typed_columns}}, true FROM missing
