WITH sold AS (
    SELECT store_id, year(shipped_date)::INT AS ship_year, staff_id,
           count(DISTINCT order_id) AS order_count, round(sum(net), 2) AS amount
    FROM sales
    WHERE order_status = 4 AND shipped_date IS NOT NULL
    GROUP BY ALL
)
SELECT sold.store_id, ship_year, staff_id, first_name, last_name, order_count,
       amount::DOUBLE AS revenue,
       rank() OVER (PARTITION BY sold.store_id, ship_year ORDER BY amount DESC NULLS LAST)::INT
           AS sales_rank
FROM sold LEFT JOIN staffs USING (staff_id)
