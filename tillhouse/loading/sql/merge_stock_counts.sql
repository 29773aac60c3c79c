WITH records AS (
    SELECT cell['store_id']::BIGINT AS store_id, cell['product_id']::BIGINT AS product_id,
           cell['quantity']::INT AS quantity, file_id, line_no
    FROM sound_records
    WHERE table_name = 'stocks'
), winners AS (
    SELECT * FROM records SEMI JOIN stores USING (store_id) SEMI JOIN products USING (product_id)
    QUALIFY row_number() OVER (PARTITION BY store_id, product_id
                               ORDER BY file_id DESC, line_no DESC) = 1
)
SELECT w.store_id, w.product_id, w.quantity, count(s.store_id) AS rows_replaced,
       sum(s.quantity)::BIGINT AS old_quantity, (w.quantity - sum(s.quantity))::BIGINT AS difference
FROM winners w LEFT JOIN stocks s ON s.store_id = w.store_id AND s.product_id = w.product_id
GROUP BY w.store_id, w.product_id, w.quantity
