WITH totals AS (SELECT round(sum(net), 2) AS total FROM sales GROUP BY order_id),
points AS (
    SELECT round_even(round(sum(net) * 0.1, 2), 0)::BIGINT AS points
    FROM sales JOIN customers USING (customer_id)
    GROUP BY customer_id
)
SELECT 'brands' AS table_name, count(*) AS row_count, 'brand_id,brand_name' AS column_names,
       NULL::DOUBLE AS control_total
FROM brands
UNION ALL
SELECT 'categories', count(*), 'category_id,category_name', NULL FROM categories
UNION ALL
SELECT 'stores', count(*), 'store_id,store_name,phone,email,street,city,state,zip_code', NULL
FROM stores
UNION ALL
SELECT 'customers', count(*),
       'customer_id,first_name,last_name,phone,email,street,city,state,zip_code,loyalty_point',
       (SELECT sum(points) FROM points)
FROM customers
UNION ALL
SELECT 'staffs', count(*), 'staff_id,first_name,last_name,phone,email,active,store_id,manager_id',
       NULL
FROM staffs
UNION ALL
SELECT 'products', count(*), 'product_id,product_name,model_year,list_price,category_id,brand_id',
       NULL
FROM products
UNION ALL
SELECT 'orders', count(*),
       'order_id,customer_id,order_status,order_date,required_date,shipped_date,total_amount,'
           || 'staff_id,store_id',
       (SELECT sum(total) FROM totals)
FROM store_orders
UNION ALL
SELECT 'stocks', count(*), 'store_id,product_id,quantity', sum(quantity) FROM stocks
UNION ALL
SELECT 'order_items', count(*), 'order_id,product_id,quantity,list_price,discount', sum(quantity)
FROM order_items
