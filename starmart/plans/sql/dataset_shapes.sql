SELECT table_name, count(row_no) AS row_count, len(column_names)::INT AS column_count
FROM raw_tables LEFT JOIN raw_rows USING (table_name)
GROUP BY table_name, column_names
