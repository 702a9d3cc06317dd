WITH stages(place, stage_name, stored_rows, units_produced) AS (
    SELECT 1, 'dim_lines', count(*), NULL FROM lines
    UNION ALL SELECT 2, 'dim_products', count(*), NULL FROM foods
    UNION ALL
    SELECT 3, coalesce(left(run_date::TEXT, 7), 'undated'), count(*), sum(units_produced)::BIGINT
    FROM loaded_runs GROUP BY 2
)
SELECT (row_number() OVER (ORDER BY place, stage_name))::INT AS stage_no, stage_name,
    if(stage_no <= 3, 1, 2) AS attempt, stored_rows, units_produced
FROM stages
