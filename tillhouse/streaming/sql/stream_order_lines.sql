WITH per_order AS (
    SELECT order_id, customer_id, count(seq) AS accepted_lines, sum(net) AS amount
    FROM (
        SELECT order_id, net, seq FROM decided_lines WHERE accepted
        UNION ALL
        SELECT order_id, net, NULL FROM lines
    ) JOIN store_orders USING (order_id)
    GROUP BY order_id, customer_id
), per_customer AS (
    SELECT customer_id, round_even(round(sum(amount) * 0.1, 2), 0)::BIGINT AS loyalty_point
    FROM per_order JOIN customers USING (customer_id)
    GROUP BY customer_id
)
SELECT order_id, accepted_lines, round(amount, 2)::DOUBLE AS total_amount, loyalty_point
FROM per_order LEFT JOIN per_customer USING (customer_id)
WHERE accepted_lines > 0
