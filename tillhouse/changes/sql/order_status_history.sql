WITH versions AS (
    SELECT * FROM order_states
    WINDOW w AS (PARTITION BY order_id ORDER BY step)
    QUALIFY order_status IS DISTINCT FROM lag(order_status) OVER w
         OR shipped_date IS DISTINCT FROM lag(shipped_date) OVER w
)
SELECT order_id, row_number() OVER w::INT AS version_no, order_status, shipped_date,
       seq AS from_seq, lead(seq) OVER w AS to_seq
FROM versions
WINDOW w AS (PARTITION BY order_id ORDER BY step)
