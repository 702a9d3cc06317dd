WITH stored(star, target, table_name, actual_rows) AS (VALUES
    ('retail', 'dim_customers', 'raw_customers', (SELECT count(*) FROM customers)),
    ('retail', 'dim_products', 'raw_products', (SELECT count(*) FROM products)),
    ('retail', 'fact_sales', 'raw_sales', (SELECT count(*) FROM loaded_sales)),
    ('production', 'dim_lines', 'raw_lines', (SELECT count(*) FROM lines)),
    ('production', 'dim_products', 'raw_food_products', (SELECT count(*) FROM foods)),
    ('production', 'fact_production_runs', 'raw_runs', (SELECT count(*) FROM loaded_runs))
)
SELECT star, target AS table_name, count(row_no) AS source_rows,
    count(DISTINCT id) AS expected_rows, actual_rows,
    if(actual_rows = count(DISTINCT id), 'PASS', 'FAIL') AS status
FROM stored LEFT JOIN raw_rows USING (table_name)
GROUP BY star, target, actual_rows
