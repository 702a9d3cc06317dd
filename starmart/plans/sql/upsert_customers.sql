WITH latest AS (
    SELECT * FROM updates WHERE customer_id IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT customer_id, u.customer_name, u.region, u.join_date, CASE
    WHEN c.row_no IS NULL THEN 'inserted'
    WHEN u.customer_name IS DISTINCT FROM c.customer_name OR u.region IS DISTINCT FROM c.region
        OR u.join_date IS DISTINCT FROM c.join_date THEN 'updated'
    ELSE 'unchanged' END AS outcome
FROM latest u LEFT JOIN customers c USING (customer_id)
UNION ALL
SELECT customer_id, customer_name, region, join_date, 'unchanged'
FROM customers ANTI JOIN latest USING (customer_id)
