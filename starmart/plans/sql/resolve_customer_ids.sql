WITH RECURSIVE links AS (
    SELECT old_customer_id AS old_id, last(new_customer_id ORDER BY changed_at, change_id) AS new_id
    FROM customer_id_changes
    WHERE old_customer_id IS NOT NULL AND new_customer_id IS NOT NULL GROUP BY old_customer_id
),
walks(path, tip) AS (
    SELECT DISTINCT []::BIGINT[], unnest([old_id, new_id]) FROM links
    UNION ALL
    SELECT list_append(path, tip), new_id FROM walks JOIN links ON tip = old_id
    WHERE NOT list_contains(path, tip)
),
ended AS (
    SELECT list_append(path, tip) AS visited, list_contains(path, tip) AS in_ring,
        if(in_ring, list_min(path[list_position(path, tip):]), tip) AS current_id
    FROM walks WHERE list_contains(path, tip) OR tip NOT IN (SELECT old_id FROM links)
)
SELECT visited[1] AS customer_id, current_id, (list_position(visited, current_id) - 1)::INT AS hops,
    in_ring
FROM ended
