-- Which of a nation's suppliers hold over half a year's shipments of a forest part in stock?
WITH shipped AS (
    SELECT l_partkey, l_suppkey, sum(l_quantity) AS units
    FROM lineitem JOIN part ON p_partkey = l_partkey
    WHERE p_name LIKE 'forest%' AND l_shipdate >= '1994-01-01' AND l_shipdate < '1995-01-01'
    GROUP BY l_partkey, l_suppkey
),
overstocked AS (
    SELECT ps_suppkey
    FROM shipped JOIN partsupp ON ps_partkey = l_partkey AND ps_suppkey = l_suppkey
    WHERE ps_availqty > 0.5 * units
)
SELECT s_name, s_address
FROM nation
JOIN supplier ON s_nationkey = n_nationkey
SEMI JOIN overstocked ON ps_suppkey = s_suppkey
WHERE n_name = 'NATION_6'
