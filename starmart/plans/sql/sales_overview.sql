WITH names AS (
    SELECT sum(amount) AS spent, row_number() OVER (ORDER BY spent DESC) AS place
    FROM all_sales JOIN all_customers USING (customer_id)
    WHERE customer_name IS NOT NULL GROUP BY customer_name
)
SELECT table_name, count(row_no) AS row_count, len(column_names)::INT AS column_count,
    coalesce((
        SELECT 100 * sum(round(spent, 2)) FILTER (place <= 5) / nullif(sum(round(spent, 2)), 0)
        FROM names
    ), 0)::DOUBLE AS top_share_pct
FROM raw_tables LEFT JOIN raw_rows USING (table_name)
WHERE table_name IN ('raw_customers', 'raw_products', 'raw_sales')
GROUP BY table_name, column_names
