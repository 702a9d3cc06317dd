WITH sizes AS (
    SELECT target AS table_name, count(row_no) AS n, count(id) AS with_id,
        count(DISTINCT id) AS ids,
        if(target = 'fact_sales', (SELECT count(*) FROM loaded_sales), ids) AS clean,
        if(target = 'fact_sales', (
            SELECT count(*) FROM raw_sales
            WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
               OR product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
        ), 0) AS orphans
    FROM (VALUES ('raw_customers', 'dim_customers'), ('raw_products', 'dim_products'),
        ('raw_sales', 'fact_sales')) star(table_name, target)
    LEFT JOIN raw_rows USING (table_name)
    GROUP BY target
),
first_accepted AS (
    SELECT CASE WHEN sum(n) = sum(clean) THEN 1 WHEN sum(ids) = sum(clean) THEN 2 ELSE 3 END AS won,
        sum(clean) = 0 AS is_empty
    FROM sizes
)
SELECT attempt::INT AS attempt, table_name, [n, ids, clean, clean][attempt] AS offered_rows,
    if(attempt = 1, n - with_id, 0) AS null_key_rows,
    if(attempt = 1, with_id - ids, 0) AS repeated_rows,
    if(attempt > won, clean, 0) AS stored_key_rows,
    [orphans, ids - clean, 0, 0][attempt] AS orphan_rows,
    attempt = won OR attempt > won AND is_empty AS accepted,
    if(attempt >= won, clean, 0) AS rows_after
FROM sizes, first_accepted, range(1, 5) attempts(attempt)
