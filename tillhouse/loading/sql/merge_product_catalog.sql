WITH records AS (
    SELECT cell['product_id']::BIGINT AS product_id, cell['product_name'] AS product_name,
           cell['model_year']::INT AS model_year, cell['list_price']::DECIMAL(12, 2) AS list_price,
           cell['category_id']::BIGINT AS category_id, cell['brand_id']::BIGINT AS brand_id,
           file_id, line_no
    FROM sound_records
    WHERE table_name = 'products'
), winners AS (
    SELECT * EXCLUDE (file_id, line_no)
    FROM records
    WHERE (category_id IS NULL OR category_id IN (SELECT category_id FROM categories))
      AND (brand_id IS NULL OR brand_id IN (SELECT brand_id FROM brands))
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY file_id DESC, line_no DESC) = 1
), changed AS (
    SELECT * FROM winners EXCEPT SELECT * FROM products
)
SELECT * REPLACE (list_price::DOUBLE AS list_price),
       if(product_id IN (SELECT product_id FROM products), 'updated', 'inserted') AS action
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM products ANTI JOIN changed USING (product_id)
