WITH spend AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start, customer_id, sum(net) AS spent
    FROM sales
    WHERE order_date IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month_start
                                 ORDER BY spent DESC NULLS LAST, customer_id)::INT AS spend_rank
    FROM spend
)
SELECT month_start, spend_rank, first_name, last_name, round(spent, 2)::DOUBLE AS total_spent
FROM ranked JOIN customers USING (customer_id)
WHERE spend_rank <= 5
