SELECT seq, order_id, product_id,
       CASE WHEN store_id IS NULL THEN 'unknown_order'
            WHEN product_id IS NOT NULL AND NOT known_product THEN 'unknown_product'
            WHEN stock_rows > 1 THEN 'duplicate_stock'
            WHEN accepted THEN 'accepted'
            ELSE 'Insufficient stock quantity' END AS outcome,
       stock_left
FROM decided_lines
