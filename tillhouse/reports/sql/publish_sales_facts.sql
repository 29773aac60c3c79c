SELECT order_id, product_id, quantity, net::DOUBLE AS net_amount, customer_id, store_id,
       order_status, order_date, shipped_date, store_name, product_name, category_name, brand_name,
       strftime(order_date, '%Y-%m') AS order_month
FROM sales
LEFT JOIN stores USING (store_id)
LEFT JOIN products USING (product_id)
LEFT JOIN categories USING (category_id)
LEFT JOIN brands USING (brand_id)
