SELECT run_id, run_date, line_id, product_id, shift_name, units_produced, defect_units,
    coalesce(downtime_minutes, 0) AS downtime_minutes, rate AS defect_rate_pct, line_name, plant,
    capacity_units_per_hour, product_name, category, batch_size_kg, shelf_life_days
FROM loaded_runs LEFT JOIN lines USING (line_id) LEFT JOIN foods USING (product_id)
