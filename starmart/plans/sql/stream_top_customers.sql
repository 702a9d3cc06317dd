WITH buyers AS (
    SELECT year(sale_date)::INT AS sale_year, customer_id, sum(amount) AS spent
    FROM all_sales WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL
)
SELECT sale_year,
    row_number() OVER (PARTITION BY sale_year ORDER BY round(spent, 2) DESC, customer_id) rank_no,
    customer_id, round(spent, 2)::DOUBLE AS revenue,
    coalesce(100 * revenue / nullif(round(sum(spent) OVER (PARTITION BY sale_year), 2), 0), 0)
        AS share_pct
FROM buyers
QUALIFY rank_no <= 5
