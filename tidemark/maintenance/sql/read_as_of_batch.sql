WITH {{topic_messages}},
history AS (
    SELECT
        append_time::DATE AS commit_day, source, event_time, event_hour,
        fastest_fee, half_hour_fee, hour_fee, economy_fee, minimum_fee
    FROM routed
    WHERE source = 'fees'
)
SELECT 'as_of' AS read_name, * FROM history WHERE commit_day <= DATE '2024-03-12'
UNION ALL
SELECT 'changes', * FROM history WHERE commit_day BETWEEN DATE '2024-03-12' AND DATE '2024-03-14'
