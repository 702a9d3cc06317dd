WITH declared(table_name, source, names, types) AS (VALUES
    ('dim_lines', 'raw_lines', ['line_id', 'line_name', 'plant', 'capacity_units_per_hour'],
        ['bigint', 'string', 'string', 'int']),
    ('dim_products', 'raw_food_products',
        ['product_id', 'product_name', 'category', 'batch_size_kg', 'shelf_life_days'],
        ['bigint', 'string', 'string', 'double', 'int']),
    ('fact_production_runs', 'raw_runs',
        ['run_id', 'run_date', 'line_id', 'product_id', 'shift_name', 'units_produced',
            'defect_units', 'downtime_minutes', 'defect_rate_pct'],
        ['bigint', 'date', 'bigint', 'bigint', 'string', 'int', 'int', 'double', 'double'])
)
SELECT table_name, column_name, column_no::INT AS column_no, types[column_no] AS data_type,
    column_no = 1 AS is_primary_key,
    CASE WHEN column_no = 1 THEN NULL WHEN column_name = 'line_id' THEN 'dim_lines'
        WHEN column_name = 'product_id' THEN 'dim_products' END AS refers_to,
    (SELECT count(*) FROM raw_rows WHERE raw_rows.table_name = source) AS rows_before,
    0::BIGINT AS rows_after
FROM (SELECT *, unnest(names) AS column_name, generate_subscripts(names, 1) column_no FROM declared)
