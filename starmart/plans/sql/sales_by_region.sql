SELECT region, round(sum(amount), 2)::DOUBLE AS revenue,
    '$' || format('{:,.2f}', revenue) AS revenue_text,
    row_number() OVER (ORDER BY revenue DESC, region) AS rank_no
FROM all_sales JOIN all_customers USING (customer_id)
WHERE region IS NOT NULL GROUP BY region
