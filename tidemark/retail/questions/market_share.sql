-- What share of America's yearly spending on one type of part went to one nation's suppliers?
SELECT
    year(o_orderdate) AS o_year,
    try_divide(double(sum(if(seller.n_name = 'NATION_1', l_net, 0))), sum(l_net)) AS mkt_share
FROM part
JOIN lineitem ON l_partkey = p_partkey
JOIN orders ON o_orderkey = l_orderkey
JOIN customer ON c_custkey = o_custkey
JOIN nation AS buyer ON buyer.n_nationkey = c_nationkey
JOIN region ON r_regionkey = buyer.n_regionkey
JOIN supplier ON s_suppkey = l_suppkey
JOIN nation AS seller ON seller.n_nationkey = s_nationkey
WHERE p_type = 'ECONOMY ANODIZED STEEL' AND r_name = 'AMERICA'
    AND o_orderdate BETWEEN '1995-01-01' AND '1996-12-31'
GROUP BY o_year
