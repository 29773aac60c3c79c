SELECT order_id, order_status, order_date, required_date, shipped_date, store_id, staff_id
FROM dated_orders
WHERE customer_id = 123
