SELECT r.order_id, count(l.order_id) AS child_rows,
       CASE WHEN count(o.order_id) = 0 THEN 'not_found'
            WHEN count(l.order_id) > 0 THEN 'blocked'
            ELSE 'allowed' END AS verdict
FROM (SELECT DISTINCT order_id FROM order_changes WHERE kind = 'delete_order') r
LEFT JOIN store_orders o ON o.order_id = r.order_id
LEFT JOIN order_items l ON l.order_id = r.order_id
WHERE r.order_id IS NOT NULL
GROUP BY r.order_id
