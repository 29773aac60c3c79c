SELECT order_id, order_status, shipped_date, step AS update_count
FROM order_states
WHERE step > 0
QUALIFY step = max(step) OVER (PARTITION BY order_id)
