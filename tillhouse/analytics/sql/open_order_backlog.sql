WITH report_days AS (
    SELECT last_day(DATE '2016-01-01' + to_months(n::INT)) AS month_end FROM range(36) AS t(n)
)
SELECT store_id, month_end, count(*) AS open_orders,
       count(*) FILTER (required_date < month_end) AS overdue_orders,
       (month_end - min(order_date))::INT AS oldest_age_days
FROM dated_orders
JOIN report_days ON order_date <= month_end AND coalesce(shipped_date > month_end, true)
WHERE order_status <> 3 AND (order_status <> 4 OR shipped_date IS NOT NULL)
GROUP BY store_id, month_end
