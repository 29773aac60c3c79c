WITH screened AS (
    SELECT *, CASE
        WHEN order_id IS NULL OR customer_id IS NULL OR order_status IS NULL
          OR staff_id IS NULL OR store_id IS NULL THEN 'missing_value'
        WHEN store_id NOT IN (SELECT store_id FROM stores)
          OR staff_id NOT IN (SELECT staff_id FROM staffs) THEN 'missing_parent'
        WHEN order_id IN (SELECT order_id FROM store_orders) THEN 'duplicate_key'
    END AS fault
    FROM changes
    WHERE kind = 'insert_order'
)
SELECT seq, order_id, order_status,
       CASE WHEN order_status IN (1, 2, 3) THEN NULL
            WHEN order_status = 4 THEN required_date
            ELSE shipped_date END AS shipped_date,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN seq = min(seq) OVER (PARTITION BY order_id, fault) THEN 'inserted'
            ELSE 'duplicate_key' END AS outcome
FROM screened
