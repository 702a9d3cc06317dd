SELECT customer_id, customer_name, region, join_date, change_id AS last_change_id,
    changed_at AS last_changed_at
FROM (SELECT * FROM customers UNION ALL BY NAME SELECT * FROM updates)
WHERE customer_id IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
