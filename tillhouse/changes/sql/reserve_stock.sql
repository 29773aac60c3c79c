WITH taken AS (
    SELECT store_id, product_id, sum(quantity) AS units
    FROM decided_lines
    WHERE accepted
    GROUP BY ALL
)
SELECT store_id, product_id, quantity::BIGINT AS quantity_before,
       (quantity - coalesce(units, 0))::BIGINT AS quantity_after
FROM stocks LEFT JOIN taken USING (store_id, product_id)
