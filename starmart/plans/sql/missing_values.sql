SELECT table_name, column_name, count(*) - count($TEXT) AS missing_cells,
    (sum(missing_cells) OVER (PARTITION BY table_name))::BIGINT AS table_missing_cells,
    count(*) AS row_count
FROM raw_cells GROUP BY table_name, column_name HAVING missing_cells > 0
