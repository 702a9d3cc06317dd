SELECT shift_name, round(sum(lost), 2)::DOUBLE AS total_downtime_minutes,
    row_number() OVER (ORDER BY total_downtime_minutes DESC, shift_name NULLS LAST) AS rank_no
FROM loaded_runs GROUP BY shift_name
