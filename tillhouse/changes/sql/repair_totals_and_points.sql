WITH marked AS (
    SELECT s.order_id, s.customer_id, s.net, d.order_id IS NULL AS kept
    FROM sales s
    LEFT JOIN (SELECT DISTINCT * FROM deleted_lines) d
        USING (order_id, product_id, quantity, list_price, discount)
), compared AS (
    SELECT 'order' AS entity, order_id AS entity_id, round(sum(net), 2)::DOUBLE AS stale_value,
           if(bool_or(kept), round(sum(net) FILTER (kept), 2), 0)::DOUBLE AS correct_value
    FROM marked
    GROUP BY order_id
    UNION ALL
    SELECT 'customer', customer_id, round_even(round(sum(net) * 0.1, 2), 0)::BIGINT,
           if(bool_or(kept), round_even(round(sum(net) FILTER (kept) * 0.1, 2), 0)::BIGINT, 0)
    FROM marked JOIN customers USING (customer_id)
    GROUP BY customer_id
)
SELECT * FROM compared WHERE stale_value IS DISTINCT FROM correct_value
