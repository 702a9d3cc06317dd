WITH declared(table_name, source, names, types) AS (VALUES
    ('dim_customers', 'raw_customers',
        ['customer_id', 'customer_name', 'region', 'join_date', 'customer_tenure_years'],
        ['bigint', 'string', 'string', 'date', 'double']),
    ('dim_products', 'raw_products',
        ['product_id', 'product_name', 'category', 'unit_price', 'price_tier'],
        ['bigint', 'string', 'string', 'double', 'string']),
    ('fact_sales', 'raw_sales',
        ['transaction_id', 'sale_date', 'customer_id', 'product_id', 'store_id', 'campaign_id',
            'sale_amount', 'sale_year', 'sale_quarter'],
        ['bigint', 'date', 'bigint', 'bigint', 'bigint', 'bigint', 'double', 'int', 'string'])
)
SELECT table_name, column_name, column_no::INT AS column_no, types[column_no] AS data_type,
    column_no = 1 AS is_primary_key,
    CASE WHEN column_no = 1 THEN NULL WHEN column_name = 'customer_id' THEN 'dim_customers'
        WHEN column_name = 'product_id' THEN 'dim_products' END AS refers_to,
    (SELECT count(*) FROM raw_rows WHERE raw_rows.table_name = source) AS rows_before,
    0::BIGINT AS rows_after
FROM (SELECT *, unnest(names) AS column_name, generate_subscripts(names, 1) column_no FROM declared)
