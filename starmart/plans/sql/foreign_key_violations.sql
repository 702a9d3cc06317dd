SELECT table_name, column_name, key_value, count(*) AS row_count, min(row_no) AS first_row_no
FROM (
    SELECT 'raw_sales', 'customer_id', customer_id, row_no
    FROM raw_sales ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'raw_sales', 'product_id', product_id, row_no
    FROM raw_sales ANTI JOIN raw_products USING (product_id)
    UNION ALL SELECT 'raw_runs', 'line_id', line_id, row_no
    FROM raw_runs ANTI JOIN raw_lines USING (line_id)
    UNION ALL SELECT 'raw_runs', 'product_id', product_id, row_no
    FROM raw_runs ANTI JOIN raw_food_products USING (product_id)
) unknown(table_name, column_name, key_value, row_no)
WHERE key_value IS NOT NULL GROUP BY ALL
