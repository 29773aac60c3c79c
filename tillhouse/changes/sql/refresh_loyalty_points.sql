SELECT customer_id,
       if(bool_and(is_new), 0, round_even(round(sum(net) FILTER (NOT is_new) * 0.1, 2), 0)::BIGINT)
           AS old_points,
       round_even(round(sum(net) * 0.1, 2), 0)::BIGINT AS loyalty_point
FROM (
    SELECT order_id, net, false AS is_new FROM lines
    UNION ALL
    SELECT order_id, net, true FROM new_lines
) JOIN store_orders USING (order_id) JOIN customers USING (customer_id)
GROUP BY customer_id
HAVING bool_or(is_new)
