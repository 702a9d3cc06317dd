WITH states AS (
    SELECT customer_id, '-infinity'::TIMESTAMP AS changed_at, 0 AS change_id, region FROM customers
    UNION ALL SELECT customer_id, changed_at, change_id, region FROM updates
),
credited AS (
    SELECT year(sale_date)::INT AS sale_year, amount,
        last(region ORDER BY changed_at, change_id) FILTER (changed_at <= sale_date) AS region_then,
        last(region ORDER BY changed_at, change_id) AS region_now
    FROM sales LEFT JOIN states USING (customer_id)
    WHERE sale_date IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY transaction_id, sale_date, amount
)
SELECT sale_year, region_then, region_now, count(*) AS sale_count,
    round(sum(amount), 2)::DOUBLE AS revenue
FROM credited GROUP BY ALL
