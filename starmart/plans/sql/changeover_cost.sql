WITH sequenced AS (
    SELECT *, lag(category) OVER on_line AS from_category,
        lag(product_id) OVER on_line <> product_id AS is_changeover,
        units_produced > 0 AND defect_units IS NOT NULL AS rated
    FROM runs LEFT JOIN foods USING (product_id)
    WHERE line_id IS NOT NULL AND product_id IS NOT NULL AND run_date IS NOT NULL
    WINDOW on_line AS (PARTITION BY line_id ORDER BY run_date, run_id)
)
SELECT from_category, category AS to_category, is_changeover, count(*) AS run_count,
    avg(lost)::DOUBLE AS mean_downtime,
    100 * sum(defect_units) FILTER (rated) / sum(units_produced) FILTER (rated) AS pooled_defect_pct
FROM sequenced WHERE is_changeover IS NOT NULL GROUP BY ALL
