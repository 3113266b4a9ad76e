WITH {{topic_messages}}
SELECT
    record_id, poller_id, append_time, fastest_fee,
    CASE WHEN fastest_fee >= 50 THEN 'raised' ELSE 'cleared' END AS alert
FROM routed
WHERE fastest_fee >= 50 OR fastest_fee BETWEEN 1 AND 35
QUALIFY (fastest_fee >= 50) <> lag(fastest_fee >= 50, 1, false) OVER (
    PARTITION BY poller_id ORDER BY append_time, record_id
)
