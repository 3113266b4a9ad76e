-- How many customers have placed no order without special requests, how many one, and so on?
WITH placed AS (
    SELECT o_custkey, count(*) AS order_count
    FROM orders
    WHERE o_comment NOT LIKE '%special%requests%'
    GROUP BY o_custkey
)
SELECT coalesce(order_count, 0) AS c_count, count(*) AS custdist
FROM customer LEFT JOIN placed ON o_custkey = c_custkey
GROUP BY c_count
