WITH headers AS (
    SELECT * FROM order_changes
    WHERE kind = 'insert_order'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1
)
SELECT l.seq AS line_seq, l.order_id, h.seq AS order_seq, h.store_id, h.customer_id,
       CASE WHEN h.seq IS NULL THEN 'waiting' WHEN l.seq < h.seq THEN 'early' ELSE 'in_order' END
           AS match_state
FROM new_lines l
ANTI JOIN store_orders USING (order_id)
LEFT JOIN headers h ON h.order_id = l.order_id
WHERE l.order_id IS NOT NULL
