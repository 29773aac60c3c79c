SELECT seq, order_id, customer_id, order_status, order_date, required_date,
       CASE WHEN order_status IN (1, 2, 3) THEN NULL
            WHEN order_status = 4 THEN required_date
            ELSE shipped_date END AS shipped_date,
       staff_id, store_id
FROM changes
WHERE kind = 'insert_order'
