WITH days AS (
    SELECT store_id,
        unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM sales WHERE store_id IS NOT NULL GROUP BY store_id
),
daily AS (
    SELECT store_id, sale_date, coalesce(sum(amount), 0) AS taken
    FROM days LEFT JOIN sales USING (store_id, sale_date) GROUP BY ALL
)
SELECT store_id, sale_date, round(taken, 2)::DOUBLE AS revenue,
    round(sum(taken) OVER (store RANGE INTERVAL 6 DAY PRECEDING), 2)::DOUBLE AS revenue_7d,
    round(sum(taken) OVER (store RANGE INTERVAL 27 DAY PRECEDING), 2)::DOUBLE AS revenue_28d,
    round(sum(taken) OVER (PARTITION BY store_id, year(sale_date) ORDER BY sale_date), 2)::DOUBLE
        AS revenue_ytd
FROM daily
WINDOW store AS (PARTITION BY store_id ORDER BY sale_date)
