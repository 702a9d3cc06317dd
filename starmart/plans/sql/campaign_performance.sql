WITH dated AS (
    SELECT *, sale_date = min(sale_date) OVER (PARTITION BY customer_id) AS is_debut
    FROM sales WHERE sale_date IS NOT NULL
),
campaigns AS (
    SELECT campaign_id, min(sale_date) AS first_date, max(sale_date) AS last_date,
        count(*) AS sale_count, round(sum(amount), 2)::DOUBLE AS revenue,
        count(DISTINCT customer_id) AS customer_count,
        count(DISTINCT customer_id) FILTER (is_debut) AS new_customers,
        avg(sale_amount) AS mean_amount
    FROM dated WHERE campaign_id IS NOT NULL GROUP BY campaign_id
)
SELECT *, (
    SELECT avg(sale_amount) FROM dated
    WHERE dated.campaign_id IS NULL AND sale_date BETWEEN first_date AND last_date
) AS baseline_amount
FROM campaigns
