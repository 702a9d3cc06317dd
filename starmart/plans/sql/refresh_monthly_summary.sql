WITH latest AS (
    SELECT * FROM corrections WHERE transaction_id IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY transaction_id ORDER BY changed_at DESC, change_id DESC) = 1
),
both_sides AS (
    SELECT true AS is_old, store_id, sale_date, amount FROM sales
    UNION ALL
    SELECT false, store_id, sale_date, amount FROM sales ANTI JOIN latest USING (transaction_id)
    UNION ALL SELECT false, store_id, sale_date, amount FROM latest WHERE NOT is_void
)
SELECT store_id, date_trunc('month', sale_date)::DATE AS sale_month,
    count(*) FILTER (is_old) AS old_sales,
    round(sum(if(is_old, amount, 0)), 2)::DOUBLE AS old_revenue,
    count(*) FILTER (NOT is_old) AS new_sales,
    round(sum(if(is_old, 0, amount)), 2)::DOUBLE AS new_revenue
FROM both_sides GROUP BY 1, 2
HAVING old_sales <> new_sales OR old_revenue <> new_revenue
