SELECT o.order_id, if(count(l.order_id) = 0, 0, round(sum(net), 2))::DOUBLE AS total_amount
FROM store_orders o LEFT JOIN lines l ON l.order_id = o.order_id
GROUP BY o.order_id
