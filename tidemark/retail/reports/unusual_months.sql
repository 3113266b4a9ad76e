-- In which months did a priority's orders stray over 5 percent from the year's monthly average?
WITH monthly AS (
    SELECT
        o_orderpriority, CAST(year(o_orderdate) AS INT) AS order_year,
        CAST(month(o_orderdate) AS INT) AS order_month, count(*) AS order_count
    FROM orders
    WHERE o_orderdate IS NOT NULL
    GROUP BY 1, 2, 3
),
compared AS (
    SELECT
        *,
        avg(order_count) OVER (PARTITION BY o_orderpriority, order_year) AS monthly_average,
        lag(order_count) OVER in_order AS previous_count,
        lead(order_count) OVER in_order AS next_count
    FROM monthly
    WINDOW in_order AS (PARTITION BY o_orderpriority ORDER BY order_year, order_month)
)
SELECT * FROM compared WHERE abs(order_count - monthly_average) * 20 > monthly_average
