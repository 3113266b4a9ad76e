SELECT * FROM topic_records
