SELECT year(sale_date)::INT AS sale_year, category, price_tier,
    round(sum(amount) FILTER (quarter(sale_date) = 1), 2)::DOUBLE AS q1_revenue,
    round(sum(amount) FILTER (quarter(sale_date) = 2), 2)::DOUBLE AS q2_revenue,
    round(sum(amount) FILTER (quarter(sale_date) = 3), 2)::DOUBLE AS q3_revenue,
    round(sum(amount) FILTER (quarter(sale_date) = 4), 2)::DOUBLE AS q4_revenue,
    round(sum(amount), 2)::DOUBLE AS year_revenue,
    coalesce(100 * year_revenue
        / nullif(round(sum(sum(amount)) OVER (PARTITION BY sale_year, category), 2), 0), 0)
        AS tier_share_pct
FROM sales JOIN products USING (product_id)
WHERE sale_date IS NOT NULL GROUP BY 1, 2, 3
