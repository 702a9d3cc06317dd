WITH monthly AS (
    SELECT line_id, date_trunc('month', run_date)::DATE AS run_month,
        capacity_units_per_hour / 60 AS per_minute,
        count(DISTINCT (run_date, shift_name)) AS shift_count, 480 * shift_count AS planned,
        round(planned - sum(lost), 2)::DOUBLE AS running, sum(units_produced) AS units,
        units - sum(defect_units) AS good
    FROM runs JOIN lines USING (line_id)
    WHERE run_date IS NOT NULL AND shift_name IS NOT NULL AND units_produced IS NOT NULL
      AND defect_units IS NOT NULL AND capacity_units_per_hour > 0
    GROUP BY 1, 2, 3
)
SELECT line_id, run_month, shift_count, running / planned AS availability,
    if(running > 0, units / (per_minute * running), NULL) AS performance,
    if(units > 0, good / units, NULL) AS quality, good / (per_minute * planned) AS effectiveness
FROM monthly
