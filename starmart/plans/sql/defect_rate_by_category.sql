SELECT category, round(avg(rate)::DECIMAL(28, 9), 2)::DOUBLE AS avg_defect_rate_pct,
    row_number() OVER (ORDER BY avg_defect_rate_pct DESC NULLS LAST, category NULLS LAST) AS rank_no
FROM loaded_runs JOIN foods USING (product_id) GROUP BY category
