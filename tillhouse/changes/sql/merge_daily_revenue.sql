WITH earlier AS (
    SELECT shipped_date, round(sum(net), 2) AS revenue FROM sales GROUP BY shipped_date
), later AS (
    SELECT shipped_date, round(sum(net), 2) AS revenue
    FROM (SELECT * FROM order_states QUALIFY step = max(step) OVER (PARTITION BY order_id))
    JOIN (SELECT order_id, net FROM lines UNION ALL SELECT order_id, net FROM new_lines)
        USING (order_id)
    GROUP BY shipped_date
)
SELECT shipped_date, a.revenue::DOUBLE AS old_revenue, b.revenue::DOUBLE AS total_revenue,
       CASE WHEN a.shipped_date IS NULL THEN 'inserted'
            WHEN b.shipped_date IS NULL THEN 'deleted'
            WHEN a.revenue IS NOT DISTINCT FROM b.revenue THEN 'unchanged'
            ELSE 'updated' END AS action
FROM earlier a FULL JOIN later b USING (shipped_date)
WHERE shipped_date IS NOT NULL
