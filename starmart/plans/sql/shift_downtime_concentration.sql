WITH shifts AS (
    SELECT plant, shift_name, count(*) AS run_count, round(sum(lost), 2) AS lost
    FROM runs JOIN lines USING (line_id) GROUP BY ALL
)
SELECT plant, shift_name, run_count, lost::DOUBLE AS downtime_minutes,
    100 * run_count / sum(run_count) OVER (PARTITION BY plant) AS run_share_pct,
    coalesce(100 * lost::DOUBLE / nullif(sum(lost) OVER (PARTITION BY plant), 0), 0)
        AS downtime_share_pct,
    row_number() OVER (PARTITION BY plant ORDER BY lost DESC, shift_name NULLS LAST) = 1 AS is_worst
FROM shifts
