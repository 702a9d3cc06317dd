WITH events AS (
    SELECT sale_date AS calendar_date, true AS is_sale FROM sales
    UNION ALL SELECT run_date, false FROM runs
),
days AS (
    SELECT unnest(generate_series(min(calendar_date), max(calendar_date), INTERVAL 1 DAY))::DATE
        AS calendar_date
    FROM events
)
SELECT calendar_date, year(calendar_date)::INT AS calendar_year,
    'Q' || quarter(calendar_date) AS calendar_quarter, month(calendar_date)::INT AS calendar_month,
    isoyear(calendar_date)::INT AS iso_year, week(calendar_date)::INT AS iso_week,
    isodow(calendar_date)::INT AS iso_weekday, count(*) FILTER (is_sale) AS sale_count,
    count(*) FILTER (NOT is_sale) AS run_count
FROM days LEFT JOIN events USING (calendar_date)
GROUP BY calendar_date
