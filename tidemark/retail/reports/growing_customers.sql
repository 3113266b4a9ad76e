-- Per segment: how many customers at least doubled their spending from one year to the next?
WITH spending AS (
    SELECT
        o_custkey,
        sum(o_totalprice) FILTER (WHERE year(o_orderdate) = 1998) AS earlier,
        sum(o_totalprice) FILTER (WHERE year(o_orderdate) = 1999) AS later
    FROM orders
    WHERE CAST(o_orderdate AS DATE) BETWEEN DATE '1998-01-01' AND DATE '1999-12-31'
    GROUP BY o_custkey
)
SELECT c_mktsegment, count(*) AS customer_count, sum(later - earlier) AS growth
FROM spending JOIN customer ON c_custkey = o_custkey
WHERE later >= 2 * earlier
GROUP BY c_mktsegment
