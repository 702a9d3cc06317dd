SELECT sale_date, region, count(*) FILTER (NOT late) AS sale_count,
    round(sum(if(late, 0, amount)), 2)::DOUBLE AS revenue, count(*) FILTER (late) AS late_count,
    round(sum(if(late, amount, 0)), 2)::DOUBLE AS late_revenue
FROM (SELECT *, received_at::DATE - sale_date > 7 AS late FROM all_sales)
JOIN customers USING (customer_id)
WHERE sale_date IS NOT NULL AND region IS NOT NULL GROUP BY ALL
