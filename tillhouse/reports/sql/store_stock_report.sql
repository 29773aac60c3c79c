SELECT store_id, category_name, sum(quantity)::BIGINT AS total_stocks
FROM stocks JOIN products USING (product_id) JOIN categories USING (category_id)
GROUP BY store_id, category_name
