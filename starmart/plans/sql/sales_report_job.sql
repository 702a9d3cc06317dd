WITH revenues AS (
    SELECT 'region' AS section, region AS label, round(sum(amount), 2)::DOUBLE AS figure
    FROM all_sales JOIN customers USING (customer_id) GROUP BY region
    UNION ALL
    SELECT 'category', spelled_category, round(sum(amount), 2)::DOUBLE
    FROM all_sales JOIN products USING (product_id) GROUP BY spelled_category
)
SELECT *, row_number() OVER (PARTITION BY section ORDER BY figure DESC, label) AS rank_no
FROM revenues WHERE label IS NOT NULL
UNION ALL
SELECT unnest(['rows', 'columns']), table_name, unnest([count(row_no), len(column_names)]), NULL
FROM raw_tables LEFT JOIN raw_rows USING (table_name)
WHERE table_name IN ('raw_customers', 'raw_products', 'raw_sales')
GROUP BY table_name, column_names
