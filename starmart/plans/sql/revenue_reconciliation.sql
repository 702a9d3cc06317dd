WITH ways(way, region, amount) AS (
    SELECT 1, region, amount FROM all_sales LEFT JOIN all_customers USING (customer_id)
    UNION ALL SELECT 2, region, amount FROM all_sales LEFT JOIN customers USING (customer_id)
    UNION ALL SELECT 3, region, amount FROM sales LEFT JOIN customers USING (customer_id)
    UNION ALL SELECT 4, region, amount FROM loaded_sales LEFT JOIN customers USING (customer_id)
)
SELECT region, round(sum(if(way = 1, amount, 0)), 2)::DOUBLE AS raw_revenue,
    round(sum(if(way = 2, amount, 0)), 2)::DOUBLE AS customers_once_revenue,
    round(sum(if(way = 3, amount, 0)), 2)::DOUBLE AS sales_once_revenue,
    round(sum(if(way = 4, amount, 0)), 2)::DOUBLE AS loaded_revenue,
    round(raw_revenue - loaded_revenue, 2) AS overstatement
FROM ways GROUP BY region
