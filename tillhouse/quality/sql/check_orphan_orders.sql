SELECT customer_id, count(DISTINCT order_id) AS order_count,
       round(sum(net), 2)::DOUBLE AS total_spent, max(order_date) AS last_order_date
FROM dated_orders LEFT JOIN lines USING (order_id) ANTI JOIN customers USING (customer_id)
GROUP BY customer_id
