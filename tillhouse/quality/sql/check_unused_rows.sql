SELECT 'brands' AS table_name, brand_id AS key_value FROM brands ANTI JOIN products USING (brand_id)
UNION ALL
SELECT 'categories', category_id FROM categories ANTI JOIN products USING (category_id)
UNION ALL
SELECT 'orders', order_id FROM store_orders ANTI JOIN order_items USING (order_id)
UNION ALL
SELECT 'products', product_id
FROM products ANTI JOIN stocks USING (product_id) ANTI JOIN order_items USING (product_id)
UNION ALL
SELECT 'staffs', staff_id
FROM staffs s
ANTI JOIN store_orders USING (staff_id)
ANTI JOIN staffs r ON r.manager_id = s.staff_id AND r.staff_id <> s.staff_id
UNION ALL
SELECT 'stores', store_id
FROM stores
ANTI JOIN staffs USING (store_id)
ANTI JOIN store_orders USING (store_id)
ANTI JOIN stocks USING (store_id)
