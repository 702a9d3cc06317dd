WITH measured(metric, value, measure, detail) AS (
    SELECT 'Highest-volume line', line_name, sum(units_produced),
        format('{:,} units', sum(units_produced)::BIGINT)
    FROM loaded_runs JOIN lines USING (line_id) GROUP BY line_name
    UNION ALL
    SELECT 'Highest avg defect rate category', category, round(avg(rate)::DECIMAL(28, 9), 2),
        round(avg(rate)::DECIMAL(28, 9), 2)::DOUBLE || '%'
    FROM loaded_runs JOIN foods USING (product_id) GROUP BY category
    UNION ALL
    SELECT 'Highest downtime shift', shift_name, round(sum(lost), 2),
        format('{:,} minutes', round_even(round(sum(lost), 2), 0)::BIGINT)
    FROM loaded_runs GROUP BY shift_name
)
SELECT metric, value, detail FROM measured WHERE measure IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY metric ORDER BY measure DESC, value NULLS LAST) = 1
