SELECT shipped_date, round(sum(net), 2)::DOUBLE AS total_revenue
FROM sales
WHERE shipped_date IS NOT NULL
GROUP BY shipped_date
