WITH sold AS (
    SELECT store_id, year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
           product_id, sum(quantity)::BIGINT AS total_quantity
    FROM sales
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT store_id, order_year, order_month,
       row_number() OVER (PARTITION BY store_id, order_year, order_month
                          ORDER BY total_quantity DESC NULLS LAST, product_id)::INT AS sales_rank,
       product_id, product_name, model_year, list_price::DOUBLE AS list_price, category_id,
       brand_id, total_quantity
FROM sold JOIN products USING (product_id)
QUALIFY sales_rank <= 5
