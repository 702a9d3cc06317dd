WITH batches AS (
    SELECT plant, category, run_date, shelf_life_days,
        sum(units_produced::BIGINT - defect_units) AS good
    FROM runs JOIN lines USING (line_id) JOIN foods USING (product_id)
    WHERE run_date IS NOT NULL AND shelf_life_days > 0 AND units_produced > defect_units
    GROUP BY ALL
),
days AS (
    SELECT plant, category, unnest(generate_series(min(run_date),
        (SELECT max(run_date) FROM batches), INTERVAL 1 DAY))::DATE AS stock_date
    FROM batches GROUP BY plant, category
)
SELECT d.plant, d.category, stock_date, sum(if(run_date = stock_date, good, 0))::BIGINT made_units,
    sum(if(stock_date - run_date = shelf_life_days, good, 0))::BIGINT AS expired_units,
    sum(if(stock_date - run_date < shelf_life_days, good, 0))::BIGINT AS fresh_units
FROM days d JOIN batches b ON d.plant IS NOT DISTINCT FROM b.plant
    AND d.category IS NOT DISTINCT FROM b.category AND run_date <= stock_date
GROUP BY ALL
