SELECT table_name, (dense_rank() OVER (PARTITION BY table_name ORDER BY row_no))::INT AS preview_no,
    column_no::INT AS column_no, column_name, cell,
    count(*) OVER (PARTITION BY table_name, column_name) AS row_count,
    (max(column_no) OVER (PARTITION BY table_name))::INT AS column_count
FROM raw_cells
QUALIFY preview_no <= 5
