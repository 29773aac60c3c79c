SELECT customer_id,
       if(count(order_id) = 0, 0, round_even(round(sum(net) * 0.1, 2), 0)::BIGINT) AS loyalty_point
FROM customers LEFT JOIN sales USING (customer_id)
GROUP BY customer_id
