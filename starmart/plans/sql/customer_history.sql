WITH states AS (
    SELECT customer_id, customer_name, region, join_date, NULL::TIMESTAMP AS valid_from
    FROM customers
    UNION ALL
    SELECT customer_id, customer_name, region, join_date, changed_at
    FROM updates WHERE customer_id IS NOT NULL
    QUALIFY change_id = max(change_id) OVER (PARTITION BY customer_id, changed_at)
),
versions AS (
    SELECT * FROM states
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER timeline = 1
        OR customer_name IS DISTINCT FROM lag(customer_name) OVER timeline
        OR region IS DISTINCT FROM lag(region) OVER timeline
        OR join_date IS DISTINCT FROM lag(join_date) OVER timeline
)
SELECT customer_id, (row_number() OVER in_order)::INT AS version_no, customer_name, region,
    join_date, valid_from, lead(valid_from) OVER in_order AS valid_to, valid_to IS NULL is_current
FROM versions
WINDOW in_order AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
