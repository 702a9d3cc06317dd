WITH top AS (
    SELECT customer_name, round(sum(amount), 2) AS revenue,
        sum(round(sum(amount), 2)) OVER () AS overall
    FROM all_sales JOIN customers USING (customer_id)
    WHERE customer_name IS NOT NULL
    GROUP BY customer_name ORDER BY revenue DESC, customer_name LIMIT 5
)
SELECT row_number() OVER (ORDER BY revenue DESC, customer_name) AS rank_no, customer_name,
    revenue::DOUBLE AS revenue, (sum(revenue) OVER ())::DOUBLE AS top_revenue,
    overall::DOUBLE AS total_revenue, if(overall = 0, 0, 100 * top_revenue / overall) AS share_pct,
    (SELECT count(*) FROM raw_customers) AS customer_rows,
    (SELECT count(*) FROM raw_products) AS product_rows,
    (SELECT count(*) FROM raw_sales) AS sales_rows
FROM top
