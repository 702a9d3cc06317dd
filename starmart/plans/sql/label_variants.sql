SELECT *, count(*) OVER (PARTITION BY table_name, column_name, tidy_label) AS spellings
FROM (
    SELECT table_name, column_name, cell AS raw_label, $LABEL AS tidy_label, count(*) AS row_count
    FROM raw_cells
    WHERE cell IS NOT NULL AND (
        column_name IN ('region', 'category', 'line_name', 'plant', 'shift_name')
        OR table_name = 'raw_food_products' AND column_name = 'product_name')
    GROUP BY table_name, column_name, cell
)
