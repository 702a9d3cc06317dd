WITH bad_days AS (
    SELECT line_id, run_date, count(*) AS n, sum(lost) AS day_lost,
        run_date - (row_number() OVER (PARTITION BY line_id ORDER BY run_date))::INT AS streak
    FROM runs WHERE line_id IS NOT NULL AND run_date IS NOT NULL
    GROUP BY line_id, run_date HAVING round(day_lost, 2) >= 60
)
SELECT line_id, min(run_date) AS first_date, max(run_date) AS last_date, count(*)::INT AS day_count,
    sum(n)::BIGINT AS run_count, round(sum(day_lost), 2)::DOUBLE AS downtime_minutes
FROM bad_days GROUP BY line_id, streak HAVING count(*) >= 3
