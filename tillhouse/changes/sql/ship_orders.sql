SELECT order_id, order_status, shipped_date
FROM order_states
QUALIFY step = max(step) OVER (PARTITION BY order_id)
