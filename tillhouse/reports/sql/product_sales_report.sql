WITH sold AS (
    SELECT product_id, product_name, sum(quantity)::BIGINT AS units, sum(net) AS amount,
           (sum(net) * 1000000)::HUGEINT AS micros
    FROM sales JOIN products USING (product_id)
    WHERE order_date BETWEEN DATE '2016-01-01' AND DATE '2016-06-01'
    GROUP BY product_id, product_name
)
SELECT product_id, product_name, units AS total_quantity_sold, amount::DOUBLE AS total_sales_amount,
       round((micros * 100000 // nullif(sum(micros) OVER (), 0))::DECIMAL(30) * 0.001, 2)::DOUBLE
           AS sales_percentage_of_total
FROM sold
