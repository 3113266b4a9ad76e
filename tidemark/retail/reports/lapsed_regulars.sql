-- How many customers ordered in two years running, but not in the third?
WITH active AS (SELECT DISTINCT o_custkey, year(o_orderdate) AS order_year FROM orders)
SELECT count(*) AS customer_count
FROM (
    SELECT o_custkey FROM active WHERE order_year = 1997
    INTERSECT ALL
    SELECT o_custkey FROM active WHERE order_year = 1998
    EXCEPT ALL
    SELECT o_custkey FROM active WHERE order_year = 1999
) AS lapsed
WHERE o_custkey IS NOT NULL
