-- Which customers returned the most revenue from a quarter's orders?
WITH returned AS (
    SELECT o_custkey, sum(l_net) AS revenue
    FROM orders JOIN lineitem ON l_orderkey = o_orderkey
    WHERE o_orderdate >= '1993-10-01' AND o_orderdate < '1994-01-01' AND l_returnflag = 'R'
    GROUP BY o_custkey
)
SELECT c_custkey, c_name, revenue, c_acctbal, n_name, c_address, c_phone, c_comment
FROM returned
JOIN customer ON c_custkey = o_custkey
JOIN nation ON n_nationkey = c_nationkey
