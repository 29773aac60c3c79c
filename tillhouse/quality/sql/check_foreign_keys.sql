SELECT table_name, column_name, missing_id, count(*) AS row_count
FROM (
    SELECT 'staffs', 'store_id', c.store_id
    FROM staffs c ANTI JOIN stores p ON p.store_id = c.store_id
    UNION ALL
    SELECT 'staffs', 'manager_id', c.manager_id
    FROM staffs c ANTI JOIN staffs p ON p.staff_id = c.manager_id
    UNION ALL
    SELECT 'products', 'category_id', c.category_id
    FROM products c ANTI JOIN categories p ON p.category_id = c.category_id
    UNION ALL
    SELECT 'products', 'brand_id', c.brand_id
    FROM products c ANTI JOIN brands p ON p.brand_id = c.brand_id
    UNION ALL
    SELECT 'store_orders', 'staff_id', c.staff_id
    FROM store_orders c ANTI JOIN staffs p ON p.staff_id = c.staff_id
    UNION ALL
    SELECT 'store_orders', 'store_id', c.store_id
    FROM store_orders c ANTI JOIN stores p ON p.store_id = c.store_id
    UNION ALL
    SELECT 'stocks', 'store_id', c.store_id
    FROM stocks c ANTI JOIN stores p ON p.store_id = c.store_id
    UNION ALL
    SELECT 'stocks', 'product_id', c.product_id
    FROM stocks c ANTI JOIN products p ON p.product_id = c.product_id
    UNION ALL
    SELECT 'order_items', 'order_id', c.order_id
    FROM order_items c ANTI JOIN store_orders p ON p.order_id = c.order_id
    UNION ALL
    SELECT 'order_items', 'product_id', c.product_id
    FROM order_items c ANTI JOIN products p ON p.product_id = c.product_id
) AS broken(table_name, column_name, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
