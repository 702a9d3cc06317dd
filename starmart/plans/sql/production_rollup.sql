SELECT CASE grouping(plant, line_id, run_month) WHEN 0 THEN 'month' WHEN 1 THEN 'line'
        WHEN 3 THEN 'plant' ELSE 'all' END AS rollup_level,
    plant, line_id, run_month, count(*) AS run_count, sum(r.units_produced)::BIGINT units_produced,
    sum(r.defect_units)::BIGINT AS defect_units, round(sum(lost), 2)::DOUBLE AS downtime_minutes,
    100 * sum(r.defect_units) FILTER (rated) / sum(r.units_produced) FILTER (rated)
        AS pooled_defect_pct,
    avg(rate) FILTER (rated) AS mean_defect_pct
FROM (
    SELECT *, date_trunc('month', run_date)::DATE AS run_month,
        units_produced > 0 AND defect_units IS NOT NULL AS rated
    FROM runs
) r JOIN lines USING (line_id)
GROUP BY ROLLUP (plant, line_id, run_month) HAVING count(*) > 0
