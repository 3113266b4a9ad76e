SELECT * EXCLUDE (record_id) FROM ({{price_rows}})
