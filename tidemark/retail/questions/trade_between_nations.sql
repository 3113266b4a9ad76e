-- How much was shipped between two nations, in each direction and year?
WITH partners AS (SELECT * FROM nation WHERE n_name IN ('NATION_3', 'NATION_8')),
sold AS (
    SELECT n_name AS supp_nation, l_orderkey, year(l_shipdate) AS l_year, l_net
    FROM partners
    JOIN supplier ON s_nationkey = n_nationkey
    JOIN lineitem ON l_suppkey = s_suppkey
    WHERE l_shipdate BETWEEN '1995-01-01' AND '1996-12-31'
),
bought AS (
    SELECT n_name AS cust_nation, o_orderkey
    FROM partners
    JOIN customer ON c_nationkey = n_nationkey
    JOIN orders ON o_custkey = c_custkey
)
SELECT supp_nation, cust_nation, l_year, sum(l_net) AS revenue
FROM sold JOIN bought ON o_orderkey = l_orderkey
WHERE supp_nation <> cust_nation
GROUP BY supp_nation, cust_nation, l_year
