-- How many suppliers without complaints can deliver each kind of part that a buyer needs?
SELECT p_brand, p_type, p_size, count(DISTINCT ps_suppkey) AS supplier_cnt
FROM part
JOIN partsupp ON ps_partkey = p_partkey
ANTI JOIN supplier ON s_suppkey = ps_suppkey AND s_comment LIKE '%Customer%Complaints%'
WHERE p_brand <> 'Brand#45' AND p_type NOT LIKE 'MEDIUM POLISHED%'
    AND p_size IN (3, 9, 14, 19, 23, 36, 45, 49)
GROUP BY p_brand, p_type, p_size
