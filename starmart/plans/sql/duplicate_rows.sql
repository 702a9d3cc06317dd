WITH copies AS (
    SELECT table_name, count(*) AS n FROM raw_rows GROUP BY table_name, [$TEXT FOR cell IN cells]
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n - 1), 0)::BIGINT AS duplicate_count, count(*) FILTER (n > 1) AS duplicate_groups
FROM raw_tables LEFT JOIN copies USING (table_name) GROUP BY table_name
