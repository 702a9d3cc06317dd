SELECT year(sale_date)::INT AS sale_year, 'Q' || quarter(sale_date) AS sale_quarter, price_tier,
    count(*) AS sale_count, round(sum(amount), 2)::DOUBLE AS revenue,
    count(*) FILTER (DATE '2026-01-01' - join_date >= 365.25) AS tenured_sales
FROM loaded_sales LEFT JOIN customers USING (customer_id) LEFT JOIN products USING (product_id)
GROUP BY ALL
