SELECT store_id, order_status, count(*) AS order_count
FROM store_orders
GROUP BY store_id, order_status
