WITH judged AS (
    SELECT *, $TEXT IS NULL AS missing, column_name LIKE '%units%' AS is_count,
        CASE WHEN column_name LIKE '%_date' THEN $DATE IS NOT NULL
            WHEN is_count THEN $COUNT IS NOT NULL ELSE $NUMBER IS NOT NULL END AS readable,
        count(*) OVER (PARTITION BY table_name, column_name, cell) AS copies
    FROM raw_cells
),
columns AS (SELECT table_name, unnest(column_names) AS column_name FROM raw_tables)
SELECT table_name, column_name, count(*) FILTER (missing) AS missing_cells,
    count(*) FILTER (readable) AS readable_cells,
    count(*) FILTER (NOT missing AND NOT readable) AS unreadable_cells,
    count(*) FILTER (is_count AND $COUNT <> $NUMBER) AS rounded_cells,
    first(cell ORDER BY copies DESC, cell) FILTER (NOT missing AND NOT readable)
        AS commonest_unreadable
FROM columns LEFT JOIN judged USING (table_name, column_name)
WHERE column_name IN ('join_date', 'sale_date', 'run_date', 'unit_price', 'sale_amount',
    'batch_size_kg', 'downtime_minutes', 'units_produced', 'defect_units')
GROUP BY ALL
