WITH cells AS (
    SELECT row_no, count($TEXT) AS filled,
        bool_or(column_name = 'downtime_minutes' AND $TEXT IS NULL) AS lacks_downtime
    FROM raw_cells
    WHERE column_name IN ('run_date', 'units_produced', 'defect_units', 'downtime_minutes')
    GROUP BY row_no
)
SELECT received_at::DATE - days_back::INT AS period_start, count(*) AS row_count,
    count(*) - count(run_id) AS null_id_rows,
    count(*) FILTER (lacks_downtime) AS missing_downtime_rows,
    count(*) FILTER (filled > (run_date IS NOT NULL)::INT + (units_produced IS NOT NULL)::INT
        + (defect_units IS NOT NULL)::INT + (downtime_minutes IS NOT NULL)::INT) AS unreadable_rows,
    count(*) FILTER (line_id IS NOT NULL AND lines.row_no IS NULL
        OR product_id IS NOT NULL AND foods.row_no IS NULL) AS orphan_rows,
    count(*) FILTER (received_at::DATE - run_date > 7) AS late_rows
FROM (SELECT *, unnest(range(7)) AS days_back FROM all_runs JOIN cells USING (row_no))
LEFT JOIN lines USING (line_id) LEFT JOIN foods USING (product_id)
GROUP BY 1
