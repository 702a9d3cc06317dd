WITH kept(table_name, kept_rows, labels_changed, null_cells) AS (
    SELECT 'raw_customers', count(*), count(*) FILTER (c.region IS DISTINCT FROM raw.region),
        3 * count(*) - count(c.customer_name) - count(c.region) - count(c.join_date)
    FROM customers c JOIN raw_customers raw USING (row_no)
    UNION ALL
    SELECT 'raw_products', count(*), count(*) FILTER (p.category IS DISTINCT FROM raw.category),
        3 * count(*) - count(p.product_name) - count(p.category) - count(p.unit_price)
    FROM products p JOIN raw_products raw USING (row_no)
    UNION ALL
    SELECT 'raw_sales', count(*), 0, 6 * count(*) - count(sale_date) - count(customer_id)
        - count(product_id) - count(store_id) - count(campaign_id) - count(sale_amount)
    FROM loaded_sales
)
SELECT table_name, count(row_no) AS rows_in, count(row_no) - count(id) AS null_id_rows,
    count(id) - count(DISTINCT id) AS repeated_rows, count(DISTINCT id) - kept_rows AS orphan_rows,
    kept_rows, labels_changed, null_cells
FROM kept LEFT JOIN raw_rows USING (table_name)
GROUP BY table_name, kept_rows, labels_changed, null_cells
