-- How many of a quarter's orders had a line that arrived after its commit date, by priority?
WITH late AS (SELECT DISTINCT l_orderkey FROM lineitem WHERE l_commitdate < l_receiptdate)
SELECT o_orderpriority, count(*) AS order_count
FROM orders JOIN late ON l_orderkey = o_orderkey
WHERE o_orderdate >= '1993-07-01' AND o_orderdate < '1993-10-01'
GROUP BY o_orderpriority
