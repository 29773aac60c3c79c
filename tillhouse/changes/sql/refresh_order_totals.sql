SELECT order_id,
       if(bool_and(is_new), 0, round(sum(net) FILTER (NOT is_new), 2))::DOUBLE AS old_total,
       round(sum(net), 2)::DOUBLE AS total_amount
FROM (
    SELECT order_id, net, false AS is_new FROM lines
    UNION ALL
    SELECT order_id, net, true FROM new_lines
) JOIN store_orders USING (order_id)
GROUP BY order_id
HAVING bool_or(is_new)
