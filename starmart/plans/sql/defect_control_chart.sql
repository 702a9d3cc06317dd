SELECT run_id, line_id, product_id, run_date, defect_units / units_produced AS defect_share,
    sum(defect_units) OVER process / sum(units_produced) OVER process AS centre,
    centre + 3 * sqrt(centre * (1 - centre) / units_produced) AS upper_limit
FROM runs
WHERE line_id IS NOT NULL AND product_id IS NOT NULL AND units_produced > 0
  AND defect_units BETWEEN 0 AND units_produced
WINDOW process AS (PARTITION BY line_id, product_id)
QUALIFY defect_share > upper_limit
