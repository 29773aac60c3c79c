SELECT *, count(*) OVER (PARTITION BY table_name, key_value) AS copies
FROM (
    SELECT table_name, file_id, line_no, try_cast(raw_value AS BIGINT) AS key_value
    FROM cells
    WHERE column_name = first_column AND fits AND NOT missing
      AND table_name NOT IN ('stocks', 'order_items')
)
QUALIFY copies > 1
