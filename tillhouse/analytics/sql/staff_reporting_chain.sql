WITH RECURSIVE below AS (
    SELECT staff_id, staff_id AS top_staff_id, 0 AS depth,
           if(manager_id IS NULL, 'rooted', 'broken') AS state
    FROM staffs
    WHERE manager_id IS NULL OR manager_id NOT IN (SELECT staff_id FROM staffs)
    UNION ALL
    SELECT s.staff_id, top_staff_id, depth + 1, state
    FROM below JOIN staffs s ON s.manager_id = below.staff_id
)
SELECT staff_id, top_staff_id, depth, coalesce(state, 'cycle') AS chain_state
FROM staffs LEFT JOIN below USING (staff_id)
