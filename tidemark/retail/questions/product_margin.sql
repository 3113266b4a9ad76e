-- How much profit did green parts make, per supplier nation and year?
SELECT n_name, year(o_orderdate) AS o_year, sum(l_net - ps_supplycost * l_quantity) AS sum_profit
FROM part
JOIN partsupp ON ps_partkey = p_partkey
JOIN supplier ON s_suppkey = ps_suppkey
JOIN nation ON n_nationkey = s_nationkey
JOIN lineitem ON l_partkey = ps_partkey AND l_suppkey = ps_suppkey
JOIN orders ON o_orderkey = l_orderkey
WHERE p_name LIKE '%green%'
GROUP BY n_name, o_year
