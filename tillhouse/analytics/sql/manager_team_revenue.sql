WITH RECURSIVE teams AS (
    SELECT staff_id, staff_id AS member_id FROM staffs
    UNION
    SELECT t.staff_id, s.staff_id FROM teams t JOIN staffs s ON s.manager_id = t.member_id
), sold AS (
    SELECT staff_id AS member_id, sum(net) AS amount FROM sales WHERE order_status = 4 GROUP BY ALL
)
SELECT staff_id, count(*) AS team_size,
       round(coalesce(sum(amount) FILTER (member_id = staff_id), 0), 2)::DOUBLE AS own_revenue,
       round(coalesce(sum(amount), 0), 2)::DOUBLE AS team_revenue
FROM teams LEFT JOIN sold USING (member_id)
GROUP BY staff_id
