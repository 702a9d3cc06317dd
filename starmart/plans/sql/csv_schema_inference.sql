WITH cells AS (
    SELECT file_name, is_data, column_no, header[column_no] AS column_name,
        if(is_data, fields[column_no], NULL) AS cell
    FROM (SELECT *, generate_subscripts(header, 1) AS column_no FROM till_lines)
    WHERE len(fields) <= len(header)
)
SELECT file_name, column_no::INT AS column_no, column_name, count(*) FILTER (is_data) AS row_count,
    count(*) FILTER (is_data AND $TEXT IS NULL) AS missing_cells,
    ['empty', 'bigint', 'double', 'string'][max(CASE
        WHEN $TEXT IS NULL THEN 1
        WHEN TRY_CAST(regexp_extract($STRIPPED, '^[+-]?\d+$') AS BIGINT) IS NOT NULL THEN 2
        WHEN $NUMBER IS NOT NULL THEN 3 ELSE 4 END)] AS inferred_type
FROM cells GROUP BY 1, 2, 3
