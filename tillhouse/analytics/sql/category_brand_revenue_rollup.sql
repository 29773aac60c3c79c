SELECT CASE grouping(order_year, category_id, brand_id)
           WHEN 0 THEN 'brand' WHEN 1 THEN 'category' WHEN 3 THEN 'year' ELSE 'total'
       END AS rollup_level,
       order_year, category_id, brand_id, sum(quantity)::BIGINT AS units,
       round(sum(net), 2)::DOUBLE AS revenue,
       round(sum(quantity * s.list_price::DECIMAL(24, 2) * discount), 2)::DOUBLE AS discount_given
FROM (SELECT *, year(order_date)::INT AS order_year FROM sales) s
LEFT JOIN products USING (product_id)
GROUP BY ROLLUP (order_year, category_id, brand_id)
HAVING count(*) > 0
