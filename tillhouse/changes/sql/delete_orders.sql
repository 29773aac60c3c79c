WITH returned AS (
    SELECT store_id, product_id, sum(quantity) AS units
    FROM deleted_orders JOIN order_items USING (order_id)
    GROUP BY ALL
)
SELECT store_id, product_id, quantity::BIGINT AS quantity_before,
       (quantity + coalesce(units, 0))::BIGINT AS quantity_after
FROM stocks LEFT JOIN returned USING (store_id, product_id)
