-- The message rules applied to the landed copy of the topic.
records AS (SELECT * FROM topic_records),
{{message_rules}}
