-- Per country code: how many customers with an above-average balance have never ordered?
WITH solvent AS (
    SELECT c_custkey, substring(c_phone, 1, 2) AS cntrycode, c_acctbal
    FROM customer
    WHERE c_acctbal > 0 AND substring(c_phone, 1, 2) IN ('13', '17', '18', '23', '29', '30', '31')
)
SELECT cntrycode, count(*) AS numcust, sum(c_acctbal) AS totacctbal
FROM solvent ANTI JOIN (SELECT DISTINCT o_custkey FROM orders) ON o_custkey = c_custkey
WHERE c_acctbal * (SELECT count(*) FROM solvent) > (SELECT sum(c_acctbal) FROM solvent)
GROUP BY cntrycode
