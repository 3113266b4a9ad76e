-- Do cheaper shipping modes make more of the urgent orders' lines arrive late?
SELECT
    l_shipmode,
    count_if(o_orderpriority IN ('1-URGENT', '2-HIGH')) AS high_line_count,
    count_if(o_orderpriority NOT IN ('1-URGENT', '2-HIGH')) AS low_line_count
FROM lineitem JOIN orders ON o_orderkey = l_orderkey
WHERE l_shipmode IN ('MAIL', 'SHIP') AND l_shipdate < l_commitdate AND l_commitdate < l_receiptdate
    AND l_receiptdate >= '1994-01-01' AND l_receiptdate < '1995-01-01'
GROUP BY l_shipmode
