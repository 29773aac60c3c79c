SELECT 'daily_revenue' AS report, 1::BIGINT AS row_count
UNION ALL
SELECT 'product_sales', count(DISTINCT product_id)
FROM sales JOIN products USING (product_id)
WHERE order_date BETWEEN DATE '2016-01-01' AND DATE '2016-06-01'
UNION ALL
SELECT 'store_monthly_revenue', count(DISTINCT coalesce(strftime(shipped_date, '%Y-%m'), ''))
FROM sales
WHERE store_id = 3 AND order_status = 4
UNION ALL
SELECT 'best_sellers', least(count(DISTINCT product_id), 5)
FROM sales JOIN products USING (product_id)
WHERE store_id = 1 AND strftime(order_date, '%Y-%m') = '2016-06'
UNION ALL
SELECT 'store_profile', count(*) FROM stores WHERE store_id = 1
UNION ALL
SELECT 'store_stock', count(DISTINCT [category_name])
FROM stocks JOIN products USING (product_id) JOIN categories USING (category_id)
WHERE store_id = 1
UNION ALL
SELECT 'order_count', least(count(*), 1) FROM store_orders WHERE store_id = 1 AND order_status = 4
UNION ALL
SELECT 'customer_orders', count(*) FROM store_orders WHERE customer_id = 123
UNION ALL
SELECT 'top_customers', count(*)
FROM (
    SELECT customer_id FROM sales
    WHERE strftime(order_date, '%Y-%m') = '2016-01'
    GROUP BY customer_id
    ORDER BY sum(net) DESC NULLS LAST, customer_id
    LIMIT 5
) JOIN customers USING (customer_id)
