SELECT order_id, product_id, quantity, list_price::DOUBLE AS list_price,
       discount::DOUBLE AS discount, store_id, stock_rows IS NOT NULL AS restocked
FROM deleted_lines
LEFT JOIN store_orders USING (order_id)
LEFT JOIN positions USING (store_id, product_id)
