WITH names AS (
    SELECT sum(amount) AS spent, row_number() OVER (ORDER BY spent DESC) AS place
    FROM all_sales JOIN all_customers USING (customer_id)
    WHERE customer_name IS NOT NULL GROUP BY customer_name
)
SELECT 5 AS top_n, coalesce(sum(round(spent, 2)) FILTER (place <= 5), 0)::DOUBLE AS top_revenue,
    coalesce(sum(round(spent, 2)), 0)::DOUBLE AS total_revenue,
    if(total_revenue = 0, 0, 100 * top_revenue / total_revenue) AS share_pct
FROM names
