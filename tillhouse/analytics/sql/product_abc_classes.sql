WITH earners AS (
    SELECT product_id, sum(net) AS amount
    FROM sales SEMI JOIN products USING (product_id)
    GROUP BY product_id
    HAVING sum(net) > 0
), ranked AS (
    SELECT *, row_number() OVER w AS revenue_rank, sum(amount) OVER w AS cumulative,
           sum(amount) OVER () AS whole
    FROM earners
    WINDOW w AS (ORDER BY amount DESC, product_id)
)
SELECT product_id, amount::DOUBLE AS revenue, revenue_rank,
       cumulative::DOUBLE / whole::DOUBLE AS cumulative_share,
       CASE WHEN cumulative - amount < whole * 0.8 THEN 'A'
            WHEN cumulative - amount < whole * 0.95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
