-- How much a year comes from lines of under a fifth of their part's usual quantity?
WITH quantities AS (
    SELECT
        l_quantity,
        sum(l_extendedprice) AS price,
        sum(count(l_quantity)) OVER (PARTITION BY l_partkey) AS part_lines,
        sum(sum(l_quantity)) OVER (PARTITION BY l_partkey) AS part_quantity
    FROM lineitem JOIN part ON p_partkey = l_partkey
    WHERE p_brand = 'Brand#23' AND p_container = 'MED BOX'
    GROUP BY l_partkey, l_quantity
)
SELECT double(sum(price)) / 7 AS avg_yearly
FROM quantities
WHERE 5 * l_quantity * part_lines < part_quantity
