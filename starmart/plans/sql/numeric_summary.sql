WITH columns AS (SELECT table_name, unnest(column_names) AS column_name FROM raw_tables),
numbers AS (
    SELECT table_name, column_name,
        if(column_name IN ('units_produced', 'defect_units'), $COUNT, $NUMBER) AS value
    FROM columns LEFT JOIN raw_cells USING (table_name, column_name)
    WHERE NOT regexp_matches(column_name, '_name|_date|region|category|plant')
)
SELECT table_name, column_name, count(value) AS value_count, round(favg(value), 2) AS mean_value,
    round(stddev_samp(value), 2) AS std_value, round(min(value), 2) AS min_value,
    round(quantile_cont(value, 0.25), 2) AS q25, round(quantile_cont(value, 0.5), 2) AS q50,
    round(quantile_cont(value, 0.75), 2) AS q75, round(max(value), 2) AS max_value
FROM numbers GROUP BY ALL
