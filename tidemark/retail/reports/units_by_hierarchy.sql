-- How do part types, and the brands within each, rank by the units sold in a year?
WITH sold AS (
    SELECT l_partkey, sum(l_quantity) AS units
    FROM lineitem
    WHERE CAST(l_shipdate AS DATE) BETWEEN DATE '1999-01-01' AND DATE '1999-12-31'
    GROUP BY l_partkey
),
levels AS (
    SELECT
        p_type, p_brand, CAST(grouping(p_type) + grouping(p_brand) AS INT) AS level,
        sum(units) AS units
    FROM sold JOIN part ON p_partkey = l_partkey
    GROUP BY ROLLUP (p_type, p_brand)
    HAVING count(*) > 0
)
SELECT
    *,
    rank() OVER (
        PARTITION BY level, CASE WHEN level = 0 THEN p_type END ORDER BY units DESC NULLS LAST
    ) AS place
FROM levels
