SELECT order_id, column_name, raw_value
FROM (
    SELECT order_id, unnest(['order_date', 'required_date', 'shipped_date']) AS column_name,
           unnest([order_date, required_date, shipped_date]) AS raw_value
    FROM store_orders
)
WHERE raw_value IS NOT NULL AND raw_value NOT IN (SELECT text FROM days WHERE day IS NOT NULL)
