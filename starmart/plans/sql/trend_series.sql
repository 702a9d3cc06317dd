SELECT run_date, row_number() OVER (ORDER BY run_date) AS point_no, count(*) AS value_count,
    avg(rate) AS mean_defect_rate_pct
FROM runs WHERE run_date IS NOT NULL AND rate IS NOT NULL GROUP BY run_date
