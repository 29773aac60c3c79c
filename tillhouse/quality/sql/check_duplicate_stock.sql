SELECT store_id, product_id, count(*) AS row_count, min(quantity) AS min_quantity,
       max(quantity) AS max_quantity, sum(quantity)::BIGINT AS total_quantity
FROM stocks
GROUP BY store_id, product_id
HAVING count(*) > 1
