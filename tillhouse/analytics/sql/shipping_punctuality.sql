SELECT store_id, date_trunc('month', shipped_date)::DATE AS month_start,
       count(*) AS shipped_orders, count(*) FILTER (shipped_date > required_date) AS late_orders,
       avg((shipped_date > required_date)::INT) AS late_share,
       avg(shipped_date - order_date) AS avg_days_to_ship,
       median(shipped_date - order_date)::DOUBLE AS median_days_to_ship
FROM dated_orders
WHERE order_status = 4
  AND order_date IS NOT NULL AND required_date IS NOT NULL AND shipped_date IS NOT NULL
GROUP BY ALL
