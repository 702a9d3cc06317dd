SELECT spelled_category AS category, round(sum(amount), 2)::DOUBLE AS revenue,
    row_number() OVER (ORDER BY revenue DESC, spelled_category) AS rank_no
FROM all_sales JOIN all_products USING (product_id)
WHERE spelled_category IS NOT NULL GROUP BY spelled_category
