-- Per nation: how many customers returned over twice the units of its average returning customer?
WITH returned_lines AS (
    SELECT l_orderkey, sum(l_quantity) AS units
    FROM lineitem
    WHERE l_returnflag = 'R'
        AND CAST(l_shipdate AS DATE) BETWEEN DATE '1999-01-01' AND DATE '1999-12-31'
    GROUP BY l_orderkey
),
returners AS (
    SELECT c_custkey, c_nationkey, sum(units) AS units
    FROM returned_lines
    JOIN orders ON o_orderkey = l_orderkey
    JOIN customer ON c_custkey = o_custkey
    GROUP BY c_custkey, c_nationkey
)
SELECT c_nationkey, count(*) AS customer_count
FROM returners AS own
WHERE units > (SELECT 2 * avg(units) FROM returners WHERE c_nationkey = own.c_nationkey)
GROUP BY c_nationkey
