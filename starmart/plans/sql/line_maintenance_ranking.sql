SELECT line_id, plant, count(*) AS run_count, round(sum(lost), 2)::DOUBLE AS downtime_minutes,
    quantile_cont(lost::DOUBLE, 0.9) AS p90_downtime, count(DISTINCT stop_date) AS stop_days,
    (max(stop_date) - min(stop_date)) / nullif(stop_days - 1, 0) AS days_between_stops,
    row_number() OVER (PARTITION BY plant ORDER BY round(sum(lost), 2) DESC, line_id) AS rank_no
FROM (SELECT line_id, lost, if(lost >= 60, run_date, NULL) AS stop_date FROM runs)
JOIN lines USING (line_id)
GROUP BY line_id, plant
