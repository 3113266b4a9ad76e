-- Which of a nation's suppliers were most often the only late one in a finished, shared order?
-- Least and greatest suppliers stand in for the comparison of each line with all of its order.
WITH delays AS (
    SELECT l_orderkey, min(late_supplier) AS culprit, count(late_supplier) AS late_lines
    FROM (
        SELECT *, if(l_receiptdate > l_commitdate, l_suppkey, NULL) AS late_supplier FROM lineitem
    )
    GROUP BY l_orderkey
    HAVING min(l_suppkey) < max(l_suppkey) AND min(late_supplier) = max(late_supplier)
)
SELECT s_name, sum(late_lines) AS numwait
FROM nation
JOIN supplier ON s_nationkey = n_nationkey
JOIN delays ON culprit = s_suppkey
JOIN orders ON o_orderkey = l_orderkey
WHERE n_name = 'NATION_4' AND o_orderstatus = 'F'
GROUP BY s_name
