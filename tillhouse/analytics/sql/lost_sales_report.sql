SELECT store_id, product_id, count(*) AS refused_lines, min(seq) AS first_refused_seq,
       sum(quantity)::BIGINT AS lost_units, round(sum(net), 2)::DOUBLE AS lost_revenue
FROM decided_lines
WHERE NOT accepted AND store_id IS NOT NULL AND known_product AND quantity IS NOT NULL
  AND coalesce(stock_rows, 0) <= 1
GROUP BY store_id, product_id
