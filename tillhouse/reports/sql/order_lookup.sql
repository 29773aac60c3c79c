SELECT o.*, product_id, quantity, list_price::DOUBLE AS list_price, discount::DOUBLE AS discount
FROM dated_orders o LEFT JOIN order_items USING (order_id)
WHERE order_id = 571
