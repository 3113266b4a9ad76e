-- The questions with their subqueries as the standard asks them, in the order of their numbers.
WITH lines AS (
    SELECT
        * REPLACE (
            TRY_CAST(l_quantity AS DECIMAL(18, 2)) AS l_quantity,
            TRY_CAST(l_extendedprice AS DECIMAL(20, 2)) AS l_extendedprice,
            TRY_CAST(l_discount AS DECIMAL(18, 2)) AS l_discount,
            TRY_CAST(l_tax AS DECIMAL(18, 2)) AS l_tax
        )
    FROM wholesale_lineitem
),
l AS (SELECT *, l_extendedprice * (1 - l_discount) AS net FROM lines),
o AS (
    SELECT * REPLACE (TRY_CAST(o_totalprice AS DECIMAL(18, 2)) AS o_totalprice)
    FROM wholesale_orders
),
c AS (
    SELECT * REPLACE (TRY_CAST(c_acctbal AS DECIMAL(18, 2)) AS c_acctbal) FROM wholesale_customer
),
s AS (
    SELECT * REPLACE (TRY_CAST(s_acctbal AS DECIMAL(18, 2)) AS s_acctbal) FROM wholesale_supplier
),
ps AS (
    SELECT * REPLACE (TRY_CAST(ps_supplycost AS DECIMAL(20, 2)) AS ps_supplycost)
    FROM wholesale_partsupp
),
places AS (FROM nation LEFT JOIN region ON r_regionkey = n_regionkey),
sellers AS (FROM s JOIN places ON n_nationkey = s_nationkey),
offers AS (FROM ps JOIN sellers ON s_suppkey = ps_suppkey),
sales AS (FROM l JOIN o ON o_orderkey = l_orderkey JOIN c ON c_custkey = o_custkey),
trade AS (
    SELECT sales.*, sellers.*, buyer.n_name AS buyer_nation, buyer.r_name AS buyer_region
    FROM sales
    JOIN sellers ON s_suppkey = l_suppkey
    JOIN places AS buyer ON buyer.n_nationkey = c_nationkey
),
parts_sold AS (FROM l JOIN wholesale_part ON p_partkey = l_partkey),
q1 AS (
    SELECT
        l_returnflag, l_linestatus, sum(l_quantity), sum(l_extendedprice), sum(net),
        sum(net * (1 + l_tax)), avg(l_quantity), avg(l_extendedprice), avg(l_discount), count(*)
    FROM l WHERE l_shipdate <= DATE '1998-12-01' - 90 GROUP BY ALL
),
q2 AS (
    SELECT s_acctbal, s_name, n_name, p_partkey, p_mfgr, s_address, s_phone, s_comment
    FROM offers JOIN wholesale_part ON p_partkey = ps_partkey
    WHERE p_size = 15 AND p_type LIKE '%BRASS' AND r_name = 'EUROPE' AND ps_supplycost = (
        SELECT min(ps_supplycost) FROM offers WHERE ps_partkey = p_partkey AND r_name = 'EUROPE'
    )
),
q3 AS (
    SELECT l_orderkey, sum(net) AS total, o_orderdate, o_shippriority
    FROM sales
    WHERE c_mktsegment = 'BUILDING' AND o_orderdate < '1995-03-15' AND l_shipdate > '1995-03-15'
    GROUP BY ALL
),
q4 AS (
    SELECT o_orderpriority, count(*)
    FROM o
    WHERE date_trunc('quarter', o_orderdate) = '1993-07-01'
        AND EXISTS (FROM l WHERE l_orderkey = o_orderkey AND l_commitdate < l_receiptdate)
    GROUP BY ALL
),
q5 AS (
    SELECT n_name, sum(net) AS total
    FROM trade
    WHERE s_nationkey = c_nationkey AND r_name = 'ASIA' AND year(o_orderdate) = 1994
    GROUP BY ALL
),
q6 AS (
    SELECT sum(l_extendedprice * l_discount)
    FROM l WHERE year(l_shipdate) = 1994 AND abs(l_discount - 0.06) <= 0.01 AND l_quantity < 24
),
q7 AS (
    SELECT n_name, buyer_nation, year(l_shipdate), sum(net)
    FROM trade
    WHERE list_sort([n_name, buyer_nation]) = ['NATION_3', 'NATION_8']
        AND year(l_shipdate) IN (1995, 1996)
    GROUP BY ALL
),
q8 AS (
    SELECT year(o_orderdate), sum(if(n_name = 'NATION_1', net, 0)) / nullif(sum(net), 0)
    FROM trade JOIN wholesale_part ON p_partkey = l_partkey
    WHERE buyer_region = 'AMERICA' AND p_type = 'ECONOMY ANODIZED STEEL'
        AND year(o_orderdate) IN (1995, 1996)
    GROUP BY ALL
),
q9 AS (
    SELECT n_name, year(o_orderdate) AS o_year, sum(net - ps_supplycost * l_quantity)
    FROM parts_sold
    JOIN offers ON ps_partkey = l_partkey AND ps_suppkey = l_suppkey
    JOIN o ON o_orderkey = l_orderkey
    WHERE p_name LIKE '%green%'
    GROUP BY ALL
),
q10 AS (
    SELECT c_custkey, c_name, sum(net) AS total, c_acctbal, n_name, c_address, c_phone, c_comment
    FROM sales JOIN nation ON n_nationkey = c_nationkey
    WHERE date_trunc('quarter', o_orderdate) = '1993-10-01' AND l_returnflag = 'R'
    GROUP BY ALL
),
stock AS (
    SELECT ps_partkey, ps_supplycost * ps_availqty AS worth FROM offers WHERE n_name = 'NATION_8'
),
q11 AS (
    SELECT ps_partkey, sum(worth) AS total
    FROM stock
    GROUP BY ALL
    HAVING total > (SELECT sum(worth) FROM stock) / (SELECT count(*) FROM s)
),
q12 AS (
    SELECT
        l_shipmode,
        sum(if(o_orderpriority = '1-URGENT' OR o_orderpriority = '2-HIGH', 1, 0)),
        sum(if(o_orderpriority <> '1-URGENT' AND o_orderpriority <> '2-HIGH', 1, 0))
    FROM l JOIN o ON o_orderkey = l_orderkey
    WHERE l_shipmode IN ('MAIL', 'SHIP') AND l_commitdate < l_receiptdate
        AND l_shipdate < l_commitdate AND year(l_receiptdate) = 1994
    GROUP BY ALL
),
q13 AS (
    SELECT placed, count(*) AS total
    FROM (
        SELECT c_custkey, count(o_orderkey) AS placed
        FROM c LEFT JOIN o ON o_custkey = c_custkey AND o_comment NOT LIKE '%special%requests%'
        GROUP BY ALL
    )
    GROUP BY ALL
),
q14 AS (
    SELECT 100 * sum(if(p_type LIKE 'PROMO%', net, 0)) / nullif(sum(net), 0)
    FROM parts_sold WHERE date_trunc('month', l_shipdate) = '1995-09-01'
),
earned AS (
    SELECT l_suppkey, sum(net) AS total
    FROM l WHERE date_trunc('quarter', l_shipdate) = '1996-01-01' GROUP BY ALL
),
q15 AS (
    SELECT s_suppkey, s_name, s_address, s_phone, total
    FROM s JOIN earned ON l_suppkey = s_suppkey WHERE total = (SELECT max(total) FROM earned)
),
q16 AS (
    SELECT p_brand, p_type, p_size, count(DISTINCT ps_suppkey) AS total
    FROM ps JOIN wholesale_part ON p_partkey = ps_partkey
    WHERE p_brand <> 'Brand#45' AND p_type NOT LIKE 'MEDIUM POLISHED%'
        AND p_size IN (3, 9, 14, 19, 23, 36, 45, 49)
        AND ps_suppkey NOT IN (SELECT s_suppkey FROM s WHERE s_comment LIKE '%Customer%Complaints%')
    GROUP BY ALL
),
q17 AS (
    SELECT sum(l_extendedprice) / 7
    FROM parts_sold
    WHERE p_brand = 'Brand#23' AND p_container = 'MED BOX'
        AND l_quantity < (SELECT avg(l_quantity) / 5 FROM l WHERE l_partkey = p_partkey)
),
q18 AS (
    SELECT c_name, c_custkey, o_orderkey, o_orderdate, o_totalprice, sum(l_quantity)
    FROM sales
    WHERE o_orderkey IN (SELECT l_orderkey FROM l GROUP BY ALL HAVING sum(l_quantity) > 300)
    GROUP BY ALL
),
q19 AS (
    SELECT sum(net)
    FROM parts_sold
    JOIN (
        VALUES
            ('Brand#12', 'SM (CASE|BOX|PACK|PKG)', 1, 5),
            ('Brand#23', 'MED (BAG|BOX|PKG|PACK)', 10, 10),
            ('Brand#34', 'LG (CASE|BOX|PACK|PKG)', 20, 15)
    ) AS kinds (p_brand, containers, fewest, largest) USING (p_brand)
    WHERE p_container SIMILAR TO containers AND l_quantity BETWEEN fewest AND fewest + 10
        AND p_size BETWEEN 1 AND largest
        AND l_shipmode IN ('AIR', 'AIR REG') AND l_shipinstruct = 'DELIVER IN PERSON'
),
q20 AS (
    SELECT s_name, s_address
    FROM sellers
    WHERE n_name = 'NATION_6' AND s_suppkey IN (
        SELECT ps_suppkey
        FROM ps
        WHERE ps_partkey IN (SELECT p_partkey FROM wholesale_part WHERE p_name LIKE 'forest%')
            AND ps_availqty > (
                SELECT 0.5 * sum(l_quantity)
                FROM l
                WHERE l_partkey = ps_partkey AND l_suppkey = ps_suppkey AND year(l_shipdate) = 1994
            )
    )
),
late AS (FROM l WHERE l_receiptdate > l_commitdate),
q21 AS (
    SELECT s_name, count(*) AS total
    FROM late JOIN sellers ON s_suppkey = l_suppkey JOIN o ON o_orderkey = l_orderkey
    WHERE o_orderstatus = 'F' AND n_name = 'NATION_4'
        AND EXISTS (FROM l WHERE l_orderkey = o_orderkey AND l_suppkey <> s_suppkey)
        AND NOT EXISTS (FROM late WHERE l_orderkey = o_orderkey AND l_suppkey <> s_suppkey)
    GROUP BY ALL
),
callable AS (FROM c WHERE c_phone[:2] IN ('13', '17', '18', '23', '29', '30', '31')),
q22 AS (
    SELECT c_phone[:2], count(*), sum(c_acctbal)
    FROM callable
    WHERE c_acctbal > (SELECT avg(c_acctbal) FROM callable WHERE c_acctbal > 0)
        AND NOT EXISTS (FROM o WHERE o_custkey = c_custkey)
    GROUP BY ALL
),
answers (question, place, answer) AS (
    SELECT 1, row_number() OVER (ORDER BY q1), to_json(q1) FROM q1
    UNION ALL
    SELECT 2, row_number() OVER (ORDER BY s_acctbal DESC, n_name, q2), to_json(q2) FROM q2
    UNION ALL
    SELECT 3, row_number() OVER (ORDER BY total DESC, o_orderdate, q3), to_json(q3) FROM q3
    UNION ALL SELECT 4, row_number() OVER (ORDER BY q4), to_json(q4) FROM q4
    UNION ALL SELECT 5, row_number() OVER (ORDER BY total DESC, q5), to_json(q5) FROM q5
    UNION ALL SELECT 6, 1, to_json(q6) FROM q6
    UNION ALL SELECT 7, row_number() OVER (ORDER BY q7), to_json(q7) FROM q7
    UNION ALL SELECT 8, row_number() OVER (ORDER BY q8), to_json(q8) FROM q8
    UNION ALL SELECT 9, row_number() OVER (ORDER BY n_name, o_year DESC), to_json(q9) FROM q9
    UNION ALL SELECT 10, row_number() OVER (ORDER BY total DESC, q10), to_json(q10) FROM q10
    UNION ALL SELECT 11, row_number() OVER (ORDER BY total DESC, q11), to_json(q11) FROM q11
    UNION ALL SELECT 12, row_number() OVER (ORDER BY q12), to_json(q12) FROM q12
    UNION ALL SELECT 13, row_number() OVER (ORDER BY total DESC, placed DESC), to_json(q13) FROM q13
    UNION ALL SELECT 14, 1, to_json(q14) FROM q14
    UNION ALL SELECT 15, row_number() OVER (ORDER BY q15), to_json(q15) FROM q15
    UNION ALL SELECT 16, row_number() OVER (ORDER BY total DESC, q16), to_json(q16) FROM q16
    UNION ALL SELECT 17, 1, to_json(q17) FROM q17
    UNION ALL
    SELECT 18, row_number() OVER (ORDER BY o_totalprice DESC, o_orderdate, q18), to_json(q18)
    FROM q18
    UNION ALL SELECT 19, 1, to_json(q19) FROM q19
    UNION ALL SELECT 20, row_number() OVER (ORDER BY q20), to_json(q20) FROM q20
    UNION ALL SELECT 21, row_number() OVER (ORDER BY total DESC, q21), to_json(q21) FROM q21
    UNION ALL SELECT 22, row_number() OVER (ORDER BY q22), to_json(q22) FROM q22
)
SELECT
    question,
    place,
    (row_number() OVER (PARTITION BY question, place ORDER BY cell.id))::INT AS column_no,
    CASE
        WHEN cell.key = 'o_orderdate' THEN left(cell.value ->> '$', 10)
        WHEN cell.type = 'VARCHAR' OR cell.key LIKE '%key' THEN cell.value ->> '$'
    END AS text_value,
    CASE WHEN text_value IS NULL THEN (cell.value ->> '$')::DOUBLE END AS number_value
FROM answers, json_each(answer) AS cell
WHERE place <= coalesce(MAP {2: 100, 3: 10, 10: 20, 18: 100, 21: 100}[question], place)
