WITH buyers AS (
    SELECT customer_id, (max(max(sale_date)) OVER () - max(sale_date))::INT AS recency_days,
        count(DISTINCT sale_date) AS active_days, round(sum(amount), 2)::DOUBLE AS revenue
    FROM sales WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT recency_score,
    (1 + 5 * (rank() OVER (ORDER BY active_days) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS revenue_score,
    revenue_score >= 4 AND recency_score <= 2 AS at_risk
FROM buyers
