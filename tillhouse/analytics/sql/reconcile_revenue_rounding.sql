WITH per_order AS (
    SELECT store_id, date_trunc('month', shipped_date)::DATE AS month_start, order_id,
           sum(round(net, 2)) AS bill, sum(net) AS amount
    FROM sales
    WHERE order_status = 4
    GROUP BY ALL
)
SELECT store_id, month_start, sum(bill)::DOUBLE AS by_line,
       sum(round(amount, 2))::DOUBLE AS by_order, round(sum(amount), 2)::DOUBLE AS rounded_once,
       (sum(bill) - round(sum(amount), 2))::DOUBLE AS line_drift,
       (sum(round(amount, 2)) - round(sum(amount), 2))::DOUBLE AS order_drift
FROM per_order
GROUP BY store_id, month_start
