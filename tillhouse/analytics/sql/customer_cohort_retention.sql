WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month
        FROM dated_orders JOIN customers USING (customer_id)
        GROUP BY customer_id
    )
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention
FROM dated_orders JOIN cohorts USING (customer_id)
WHERE order_date IS NOT NULL
GROUP BY cohort_month, months_since, cohort_size
