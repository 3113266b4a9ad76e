-- What percentage of a month's revenue came from promotional parts?
SELECT 100 * try_divide(double(sum(if(p_type LIKE 'PROMO%', l_net, 0))), sum(l_net)) AS percentage
FROM lineitem JOIN part ON p_partkey = l_partkey
WHERE l_shipdate >= '1995-09-01' AND l_shipdate < '1995-10-01'
