WITH top AS (
    SELECT customer_name, round(sum(amount), 2) AS revenue,
        sum(round(sum(amount), 2)) OVER () AS overall
    FROM all_sales JOIN all_customers USING (customer_id)
    WHERE customer_name IS NOT NULL
    GROUP BY customer_name ORDER BY revenue DESC, customer_name LIMIT 5
)
SELECT row_number() OVER (ORDER BY revenue DESC, customer_name) AS rank_no, customer_name,
    revenue::DOUBLE AS revenue,
    if(overall = 0, 0, 100 * sum(revenue) OVER () / overall::DOUBLE) AS top_share_pct
FROM top
