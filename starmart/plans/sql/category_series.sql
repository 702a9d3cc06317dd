SELECT category, count(*) AS value_count, round(sum(amount), 2)::DOUBLE / count(*) AS mean_amount
FROM sales JOIN products USING (product_id)
WHERE sale_amount IS NOT NULL AND category IS NOT NULL GROUP BY category
