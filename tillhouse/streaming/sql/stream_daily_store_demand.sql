SELECT store_id, sent_at::DATE AS sent_day, count(*) AS line_count, sum(quantity)::BIGINT AS units,
       round(sum(net), 2)::DOUBLE AS net_amount
FROM new_lines JOIN store_orders USING (order_id)
GROUP BY ALL
