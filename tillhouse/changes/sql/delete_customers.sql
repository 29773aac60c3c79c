SELECT c.customer_id, count(DISTINCT o.order_id) AS orders_removed,
       count(l.order_id) AS lines_removed,
       coalesce(sum(l.quantity) FILTER (s.stock_rows > 0), 0)::BIGINT AS units_returned
FROM deleted_customers c
LEFT JOIN store_orders o ON o.customer_id = c.customer_id
LEFT JOIN order_items l ON l.order_id = o.order_id
LEFT JOIN positions s ON s.store_id = o.store_id AND s.product_id = l.product_id
GROUP BY c.customer_id
