SELECT {{typed_columns}}, count(*) AS copies FROM ({{stored_rows}}) GROUP BY ALL
