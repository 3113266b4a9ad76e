-- Which are the dearest orders of more than 300 units?
WITH sizes AS (SELECT l_orderkey, sum(l_quantity) AS units FROM lineitem GROUP BY l_orderkey)
SELECT c_name, c_custkey, o_orderkey, o_orderdate, o_totalprice, units
FROM sizes
JOIN orders ON o_orderkey = l_orderkey
JOIN customer ON c_custkey = o_custkey
WHERE units > 300
