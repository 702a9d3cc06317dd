WITH key_map AS (
    SELECT row_number() OVER (ORDER BY load_no, customer_id) - 1 AS customer_key, *
    FROM (
        SELECT NULL::BIGINT AS customer_id, 0 AS load_no
        UNION SELECT customer_id, 1 FROM customers
        UNION SELECT customer_id, 2 FROM updates ANTI JOIN customers USING (customer_id)
        WHERE customer_id IS NOT NULL
    )
),
keyed AS (
    SELECT coalesce(customer_key, 0) AS customer_key, amount
    FROM sales LEFT JOIN key_map USING (customer_id)
)
SELECT customer_key, customer_id, load_no, count(amount) AS sale_count,
    round(coalesce(sum(amount), 0), 2)::DOUBLE AS revenue
FROM key_map LEFT JOIN keyed USING (customer_key)
GROUP BY ALL
