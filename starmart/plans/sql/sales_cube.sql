SELECT grouping(region) = 0 AS by_region, grouping(category) = 0 AS by_category,
    CASE grouping(sale_year, sale_quarter) WHEN 0 THEN 'quarter' WHEN 1 THEN 'year' ELSE 'all' END
        AS period_level,
    region, category, sale_year, sale_quarter, count(*) AS sale_count,
    count(DISTINCT customer_id) AS customer_count, round(sum(amount), 2)::DOUBLE AS revenue
FROM (
    SELECT *, year(sale_date)::INT AS sale_year, 'Q' || quarter(sale_date) AS sale_quarter
    FROM sales
)
LEFT JOIN customers USING (customer_id) LEFT JOIN products USING (product_id)
GROUP BY CUBE (region, category), ROLLUP (sale_year, sale_quarter)
HAVING count(*) > 0
