WITH members AS (
    SELECT customer_id, date_trunc('quarter', join_date)::DATE AS cohort_start,
        count(*) OVER (PARTITION BY cohort_start) AS cohort_size
    FROM customers
)
SELECT cohort_start, date_diff('quarter', cohort_start, sale_date)::INT AS quarters_since,
    cohort_size, count(DISTINCT customer_id) AS active_customers,
    100 * active_customers / cohort_size AS retention_pct, round(sum(amount), 2)::DOUBLE AS revenue
FROM sales JOIN members USING (customer_id)
WHERE sale_date >= cohort_start GROUP BY 1, 2, 3
