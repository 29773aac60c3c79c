WITH returned AS (
    SELECT store_id, product_id, sum(quantity) AS units
    FROM deleted_orders JOIN order_items USING (order_id)
    GROUP BY ALL
), stocked AS (
    SELECT store_id, sum(quantity + coalesce(units, 0)) AS units
    FROM stocks LEFT JOIN returned USING (store_id, product_id)
    GROUP BY store_id
), remaining AS (
    SELECT store_id, count(DISTINCT o.order_id) AS order_count, count(l.order_id) AS line_count
    FROM store_orders o
    ANTI JOIN deleted_orders USING (order_id)
    LEFT JOIN order_items l ON l.order_id = o.order_id
    GROUP BY store_id
)
SELECT store_id, coalesce(order_count, 0) AS orders_left, coalesce(line_count, 0) AS lines_left,
       coalesce(units, 0)::BIGINT AS stock_units
FROM (SELECT store_id FROM store_orders UNION SELECT store_id FROM stocks)
LEFT JOIN remaining USING (store_id)
LEFT JOIN stocked USING (store_id)
