SELECT raw.* REPLACE (tidy.region AS region)
FROM raw_customers raw JOIN all_customers tidy USING (row_no)
