WITH months AS (
    SELECT store_id, strftime(shipped_date, '%Y-%m') AS time,
           (sum(round(net, 2)) * 100)::HUGEINT AS cents
    FROM sales
    WHERE order_status = 4
    GROUP BY ALL
), compared AS (
    SELECT *, lag(cents, 1, 0) OVER (PARTITION BY store_id ORDER BY time NULLS FIRST) AS previous
    FROM months
)
SELECT store_id, time, cents / 100 AS total_revenue, previous / 100 AS prev_revenue,
       round(((cents - previous) * 100000 // nullif(previous, 0))::DECIMAL(30) * 0.001, 2)::DOUBLE
           AS percent_change
FROM compared
