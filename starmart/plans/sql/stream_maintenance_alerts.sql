WITH RECURSIVE levels AS (
    SELECT line_id, run_id, count(*) OVER so_far AS n, sum(greatest(lost, 0)) OVER so_far AS level
    FROM runs WHERE line_id IS NOT NULL
    WINDOW so_far AS (PARTITION BY line_id ORDER BY row_no)
),
alerts(line_id, alert_no, run_id, run_count, downtime_minutes, n, level) AS (
    SELECT DISTINCT line_id, 0::BIGINT, 0::BIGINT, 0::BIGINT, 0::DOUBLE, 0::BIGINT,
        0::DECIMAL(38, 8)
    FROM levels
    UNION ALL
    SELECT line_id, alert_no + 1, arg_min(l.run_id, l.n), min(l.n - a.n),
        round(min(l.level - a.level), 2), min(l.n), min(l.level)
    FROM alerts a JOIN levels l USING (line_id)
    WHERE round(l.level - a.level, 2) >= 480 GROUP BY line_id, alert_no
)
SELECT line_id, alert_no, run_id, run_count, downtime_minutes FROM alerts WHERE alert_no > 0
