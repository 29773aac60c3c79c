SELECT order_id, 'shipped_without_date' AS rule, store_id, order_status
FROM dated_orders WHERE order_status = 4 AND shipped_date IS NULL
UNION ALL
SELECT order_id, 'date_without_shipping', store_id, order_status
FROM dated_orders WHERE order_status IN (1, 2, 3) AND shipped_date IS NOT NULL
UNION ALL
SELECT order_id, 'shipped_before_order', store_id, order_status
FROM dated_orders WHERE shipped_date < order_date
UNION ALL
SELECT order_id, 'required_before_order', store_id, order_status
FROM dated_orders WHERE required_date < order_date
