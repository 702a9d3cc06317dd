WITH offered AS (
    SELECT *, date_trunc('quarter', received_at)::DATE AS delivery,
        row_number() OVER (PARTITION BY transaction_id, delivery ORDER BY row_no) > 1 AS is_repeat,
        customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
            OR product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
            AS is_orphan
    FROM all_sales
),
judged AS (
    SELECT delivery, amount, CASE
        WHEN transaction_id IS NULL THEN 'null id'
        WHEN delivery > min(delivery) FILTER (NOT is_repeat AND NOT is_orphan)
            OVER (PARTITION BY transaction_id) THEN 'known'
        WHEN is_repeat THEN 'repeated' WHEN is_orphan THEN 'orphan' ELSE 'inserted' END AS fate
    FROM offered
)
SELECT delivery, count(*) AS rows_in, count(*) FILTER (fate = 'null id') AS null_id_rows,
    count(*) FILTER (fate = 'known') AS known_rows,
    count(*) FILTER (fate = 'repeated') AS repeated_rows,
    count(*) FILTER (fate = 'orphan') AS orphan_rows,
    count(*) FILTER (fate = 'inserted') AS inserted_rows,
    (sum(inserted_rows) OVER so_far)::BIGINT AS rows_after,
    round(sum(sum(if(fate = 'inserted', amount, 0))) OVER so_far, 2)::DOUBLE AS revenue_after
FROM judged GROUP BY delivery
WINDOW so_far AS (ORDER BY delivery)
