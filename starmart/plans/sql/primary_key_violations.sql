SELECT table_name, id AS key_value, if(id IS NULL, 'null_key', 'repeated') AS violation,
    count(*) AS row_count, count(DISTINCT [$TEXT FOR cell IN cells]) AS variants,
    min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM raw_rows GROUP BY table_name, id HAVING id IS NULL OR count(*) > 1
