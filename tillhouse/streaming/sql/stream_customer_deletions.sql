SELECT o.order_id, o.customer_id, count(l.order_id) AS line_count
FROM store_orders o
ANTI JOIN deleted_customers USING (customer_id)
LEFT JOIN order_items l ON l.order_id = o.order_id
GROUP BY o.order_id, o.customer_id
