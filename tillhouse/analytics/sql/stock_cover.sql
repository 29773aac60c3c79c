WITH held AS (
    SELECT store_id, product_id, sum(quantity) AS units FROM stocks GROUP BY ALL
), sold AS (
    SELECT store_id, product_id, sum(quantity) AS units
    FROM sales
    WHERE product_id IS NOT NULL AND order_date BETWEEN DATE '2018-10-03' AND DATE '2018-12-31'
    GROUP BY ALL
)
SELECT store_id, product_id, coalesce(held.units, 0)::BIGINT AS on_hand,
       coalesce(sold.units, 0)::BIGINT AS units_sold,
       CASE WHEN on_hand > 0 AND units_sold > 0 THEN 90 * on_hand / units_sold END AS days_of_cover,
       CASE WHEN held.store_id IS NULL THEN 'unstocked'
            WHEN on_hand <= 0 THEN 'sold_out'
            WHEN units_sold <= 0 THEN 'idle'
            ELSE 'selling' END AS stock_state
FROM held FULL JOIN sold USING (store_id, product_id)
