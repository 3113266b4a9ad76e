SELECT
    n_nationkey,
    year(o_orderdate)::INT AS order_year,
    n_name,
    r_name,
    count(*) AS line_count,
    sum(l_extendedprice * (1 - l_discount)) AS revenue,
    coalesce(
        sum(l_extendedprice * (1 - l_discount)) FILTER (s_nationkey = c_nationkey), 0
    ) AS local_revenue
FROM lineitem
JOIN orders ON o_orderkey = l_orderkey
JOIN customer ON c_custkey = o_custkey
JOIN nation ON n_nationkey = c_nationkey
JOIN region ON r_regionkey = n_regionkey
LEFT JOIN supplier ON s_suppkey = l_suppkey
WHERE o_orderdate IS NOT NULL AND l_extendedprice IS NOT NULL AND l_discount IS NOT NULL
GROUP BY ALL
