SELECT * EXCLUDE (record_id) FROM ({{blocktip_rows}})
