WITH sold AS (
    SELECT category, date_trunc('quarter', sale_date)::DATE AS quarter_start, sum(amount) AS amount
    FROM sales JOIN products USING (product_id)
    WHERE sale_date IS NOT NULL AND category IS NOT NULL GROUP BY ALL
),
quarters AS (
    SELECT category, unnest(generate_series(min(quarter_start), max(quarter_start),
        INTERVAL 3 MONTH))::DATE AS quarter_start
    FROM sold GROUP BY category
),
series AS (
    SELECT category, quarter_start, round(coalesce(amount, 0), 2)::DOUBLE AS revenue
    FROM quarters LEFT JOIN sold USING (category, quarter_start)
)
SELECT now.*, 100 * (now.revenue - q.revenue) / q.revenue AS quarter_growth_pct,
    100 * (now.revenue - y.revenue) / y.revenue AS year_growth_pct
FROM series now
LEFT JOIN series q ON q.category = now.category AND q.revenue > 0
    AND q.quarter_start = now.quarter_start - INTERVAL 3 MONTH
LEFT JOIN series y ON y.category = now.category AND y.revenue > 0
    AND y.quarter_start = now.quarter_start - INTERVAL 1 YEAR
