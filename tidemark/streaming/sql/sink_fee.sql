SELECT * EXCLUDE (record_id) FROM ({{fee_rows}})
