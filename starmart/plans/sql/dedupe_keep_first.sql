SELECT * FROM raw_runs SEMI JOIN runs USING (row_no)
