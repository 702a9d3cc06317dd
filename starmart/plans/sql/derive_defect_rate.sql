SELECT run_id, run_date, line_id, product_id, shift_name, units_produced, defect_units,
    coalesce(downtime_minutes, 0) AS downtime_minutes, rate AS defect_rate_pct
FROM runs
