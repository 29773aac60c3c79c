SELECT store_id, brand_id, brand_name, count(DISTINCT product_id) AS product_count,
       sum(quantity)::BIGINT AS units,
       sum(quantity * list_price::DECIMAL(24, 2))::DOUBLE AS stock_value,
       count(*) FILTER (quantity IS NULL OR list_price IS NULL) AS unvalued_rows
FROM stocks JOIN products USING (product_id) LEFT JOIN brands USING (brand_id)
GROUP BY store_id, brand_id, brand_name
