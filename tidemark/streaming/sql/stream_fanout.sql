WITH {{topic_messages}}
SELECT {{typed_columns}} FROM routed
