WITH profiles AS (
    SELECT customer_id, (DATE '2018-12-31' - max(order_date))::INT AS recency_days,
           count(DISTINCT order_id) AS order_count,
           round(coalesce(sum(net), 0), 2)::DOUBLE AS total_spent, count(*) OVER () AS n
    FROM dated_orders JOIN customers USING (customer_id) LEFT JOIN lines USING (order_id)
    WHERE order_date <= DATE '2018-12-31'
    GROUP BY customer_id
)
SELECT * EXCLUDE (n),
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n)::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // n)::INT AS m_score
FROM profiles
