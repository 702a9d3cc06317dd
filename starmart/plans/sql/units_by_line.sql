SELECT line_name, sum(r.units_produced)::BIGINT AS units_produced,
    row_number() OVER (ORDER BY sum(r.units_produced) DESC NULLS LAST, line_name NULLS LAST) rank_no
FROM loaded_runs r JOIN lines USING (line_id) GROUP BY line_name
