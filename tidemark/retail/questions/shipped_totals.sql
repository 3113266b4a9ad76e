-- How much business was billed, shipped and returned up to a given day?
SELECT
    l_returnflag,
    l_linestatus,
    sum(l_quantity) AS sum_qty,
    sum(l_extendedprice) AS sum_base_price,
    sum(l_net) AS sum_disc_price,
    sum(l_net * (1 + l_tax)) AS sum_charge,
    try_divide(double(sum(l_quantity)), count(l_quantity)) AS avg_qty,
    try_divide(double(sum(l_extendedprice)), count(l_extendedprice)) AS avg_price,
    try_divide(double(sum(l_discount)), count(l_discount)) AS avg_disc,
    count(*) AS count_order
FROM lineitem
WHERE l_shipdate <= '1998-09-02'
GROUP BY l_returnflag, l_linestatus
