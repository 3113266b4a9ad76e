-- What share of its part type's revenue did each brand earn in a month?
SELECT
    p_type,
    p_brand,
    sum(l_extendedprice) AS revenue,
    sum(l_extendedprice) / nullif(sum(sum(l_extendedprice)) OVER (PARTITION BY p_type), 0) AS share
FROM lineitem JOIN part ON p_partkey = l_partkey
WHERE CAST(l_shipdate AS DATE) BETWEEN DATE '1999-02-01' AND DATE '1999-02-28'
GROUP BY p_type, p_brand
