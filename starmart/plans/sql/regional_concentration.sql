WITH buyers AS (
    SELECT region, year(sale_date)::INT AS sale_year, customer_id, round(sum(amount), 2) AS spent
    FROM sales JOIN customers USING (customer_id)
    WHERE sale_date IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2, 3 HAVING spent > 0
),
placed AS (
    SELECT *, count(*) OVER (PARTITION BY region, sale_year) AS n,
        row_number() OVER (PARTITION BY region, sale_year ORDER BY spent, customer_id DESC) AS i
    FROM buyers
)
SELECT region, sale_year, n AS customer_count, sum(spent)::DOUBLE AS revenue,
    arg_max(customer_id, i) AS top_customer_id,
    100 * sum(spent) FILTER (i > n - 5) / revenue AS top5_share_pct,
    sum((2 * i - n - 1) * spent::DOUBLE) / (n * revenue) AS gini
FROM placed GROUP BY region, sale_year, n
