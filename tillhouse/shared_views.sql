-- Views that the statements in the sql folders share.
WITH RECURSIVE

-- Every date text in use that names a day.
days AS (
    SELECT text, try_cast(text AS DATE) AS day
    FROM (
        SELECT unnest([order_date, required_date, shipped_date]) AS text FROM store_orders
        UNION
        SELECT unnest([order_date, required_date, shipped_date]) FROM order_changes
    )
    WHERE regexp_full_match(text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND text NOT LIKE '0000%'
),
dated_orders AS (
    SELECT o.* REPLACE (a.day AS order_date, b.day AS required_date, c.day AS shipped_date)
    FROM store_orders o
    LEFT JOIN days a ON a.text = o.order_date
    LEFT JOIN days b ON b.text = o.required_date
    LEFT JOIN days c ON c.text = o.shipped_date
),
changes AS (
    SELECT o.* REPLACE (a.day AS order_date, b.day AS required_date, c.day AS shipped_date)
    FROM (SELECT DISTINCT * FROM order_changes) o
    LEFT JOIN days a ON a.text = o.order_date
    LEFT JOIN days b ON b.text = o.required_date
    LEFT JOIN days c ON c.text = o.shipped_date
),

-- Lines with their net amount.
lines AS (
    SELECT *, quantity * list_price::DECIMAL(24, 2) * (1 - discount) AS net FROM order_items
),
new_lines AS (
    SELECT DISTINCT *, quantity * list_price::DECIMAL(24, 2) * (1 - discount) AS net
    FROM new_order_items
),
sales AS (SELECT * FROM dated_orders JOIN lines USING (order_id)),
deleted_lines AS (
    SELECT * FROM lines
    SEMI JOIN (SELECT * FROM order_changes WHERE kind = 'delete_line') r
        USING (order_id, product_id, quantity, list_price, discount)
),
deleted_customers AS (
    SELECT customer_id FROM customers
    SEMI JOIN (SELECT * FROM order_changes WHERE kind = 'delete_customer') r USING (customer_id)
),
deleted_orders AS (
    SELECT order_id, store_id FROM store_orders
    SEMI JOIN (SELECT * FROM order_changes WHERE kind = 'delete_order') r USING (order_id)
),

-- New lines taking stock one at a time.
positions AS (
    SELECT store_id, product_id, count(*) AS stock_rows,
           CASE WHEN count(*) = 1 THEN max(quantity)::BIGINT END AS stock
    FROM stocks
    GROUP BY store_id, product_id
),
located_lines AS (
    SELECT l.*, o.store_id, p.product_id IS NOT NULL AS known_product, s.stock_rows, s.stock
    FROM new_lines l
    LEFT JOIN store_orders o ON o.order_id = l.order_id
    LEFT JOIN products p ON p.product_id = l.product_id
    LEFT JOIN positions s ON s.store_id = o.store_id AND s.product_id = l.product_id
),
queued_lines AS (
    SELECT *, row_number() OVER (PARTITION BY store_id, product_id ORDER BY seq) AS turn
    FROM located_lines
    WHERE known_product AND stock IS NOT NULL AND quantity IS NOT NULL
),
turns AS (
    SELECT store_id, product_id, 0::BIGINT AS turn, NULL::BIGINT AS seq, false AS accepted,
           stock AS stock_left
    FROM queued_lines
    WHERE turn = 1
    UNION ALL
    SELECT q.store_id, q.product_id, q.turn, q.seq, t.stock_left >= q.quantity,
           t.stock_left - CASE WHEN t.stock_left >= q.quantity THEN q.quantity ELSE 0 END
    FROM turns t
    JOIN queued_lines q
        ON q.store_id = t.store_id AND q.product_id = t.product_id AND q.turn = t.turn + 1
),
decided_lines AS (
    SELECT l.*, coalesce(t.accepted, false) AS accepted,
           CASE WHEN t.accepted THEN t.stock_left END AS stock_left
    FROM located_lines l
    LEFT JOIN turns t ON t.seq = l.seq
),

-- The state of each stored order at the start (step 0) and after each of its updates.
updates AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY seq) AS step
    FROM changes
    WHERE kind = 'update_order'
),
order_states AS (
    SELECT order_id, 0::BIGINT AS step, NULL::BIGINT AS seq, order_status, shipped_date
    FROM dated_orders
    UNION ALL
    SELECT u.order_id, u.step, u.seq,
           CASE WHEN u.shipped_date IS NOT NULL AND s.shipped_date IS NULL AND s.order_status <> 3
                THEN 4 ELSE coalesce(u.order_status, s.order_status) END,
           u.shipped_date
    FROM order_states s
    JOIN updates u ON u.order_id = s.order_id AND u.step = s.step + 1
),

-- The import files: one cell per field of each well-formed record.
declared AS (
    SELECT table_name, string_split(names, ' ') AS names, string_split(required, ' ') AS required
    FROM (VALUES
        ('brands', 'brand_id brand_name', 'brand_id'),
        ('categories', 'category_id category_name', 'category_id'),
        ('stores', 'store_id store_name phone email street city state zip_code', 'store_id'),
        ('staffs', 'staff_id first_name last_name phone email active store_id manager_id',
         'staff_id'),
        ('customers', 'customer_id first_name last_name phone email street city state zip_code',
         'customer_id'),
        ('products', 'product_id product_name model_year list_price category_id brand_id',
         'product_id'),
        ('stocks', 'store_id product_id quantity', 'store_id product_id'),
        ('orders',
         'order_id customer_id order_status order_date required_date shipped_date'
             || ' staff_id store_id',
         'order_id customer_id order_status staff_id store_id'),
        ('order_items', 'order_id product_id quantity list_price discount', 'order_id')
    ) AS t(table_name, names, required)
),
split_lines AS (
    SELECT table_name, file_id, line_no,
           [CASE WHEN f LIKE '"%' THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END
            FOR f IN regexp_extract_all(text, '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM (SELECT *, regexp_replace(line_text, '\r$', '') || ',' AS text FROM import_lines)
    WHERE text <> ',' AND regexp_full_match(text, '(("([^"]|"")*"|[^",]*),)*')
),
raw_cells AS (
    SELECT r.table_name, r.file_id, r.line_no, d.required, d.names[1] AS first_column,
           unnest(h.fields) AS column_name, unnest(r.fields) AS field
    FROM split_lines r
    JOIN split_lines h ON h.file_id = r.file_id AND h.line_no = 1
    JOIN declared d ON d.table_name = r.table_name
    WHERE r.line_no > 1
      AND len(r.fields) = len(h.fields)
      AND list_sort(h.fields) = list_sort(d.names)
),
cells AS (
    SELECT *, raw_value IS NULL AND list_contains(required, column_name) AS missing,
           raw_value IS NULL OR CASE
               WHEN max_length IS NOT NULL THEN length(raw_value) <= max_length
               WHEN NOT regexp_full_match(raw_value, '-?[0-9]+(\.[0-9]+)?') THEN false
               WHEN column_name = 'list_price'
                   THEN try_cast(raw_value AS DECIMAL(12, 2)) IS NOT NULL
               WHEN column_name = 'discount' THEN try_cast(raw_value AS DECIMAL(5, 4)) IS NOT NULL
               WHEN contains(raw_value, '.') THEN false
               WHEN suffix(column_name, '_id') THEN try_cast(raw_value AS BIGINT) IS NOT NULL
               ELSE try_cast(raw_value AS INTEGER) IS NOT NULL
           END AS fits
    FROM (
        SELECT *, nullif(nullif(field, ''), 'NULL') AS raw_value,
               CASE WHEN column_name IN ('street', 'product_name') THEN 100
                    WHEN suffix(column_name, '_date') THEN 20
                    WHEN suffix(column_name, '_name') THEN 50
                    WHEN column_name IN ('phone', 'email', 'city', 'state') THEN 50
               END AS max_length
        FROM raw_cells
    )
),
sound_records AS (
    SELECT table_name, file_id, line_no, map_from_entries(list((column_name, raw_value))) AS cell
    FROM cells
    GROUP BY table_name, file_id, line_no
    HAVING bool_and(fits AND NOT missing)
)
