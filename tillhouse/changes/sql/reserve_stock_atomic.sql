WITH running AS (
    SELECT *, sum(quantity) OVER (PARTITION BY store_id, product_id ORDER BY seq) AS demand
    FROM located_lines
), requested AS (
    SELECT store_id, product_id, max(demand)::BIGINT AS peak_demand, max(stock) AS stock_before,
           bool_and(known_product AND quantity IS NOT NULL AND coalesce(stock >= demand, false))
               AS fits,
           sum(quantity) AS units
    FROM running
    GROUP BY store_id, product_id
)
SELECT * EXCLUDE (units), bool_and(fits) OVER () AS batch_accepted,
       (stock_before - if(bool_and(fits) OVER (), units, 0))::BIGINT AS stock_after
FROM requested
