WITH RECURSIVE members AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, store_id, sale_date) AS basket,
        product_id
    FROM sales
    WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND sale_date IS NOT NULL
      AND product_id IS NOT NULL
),
subsets(basket, ids) AS (
    SELECT basket, [product_id] FROM members
    UNION ALL
    SELECT basket, list_append(ids, product_id) FROM subsets JOIN members USING (basket)
    WHERE product_id > ids[-1] AND len(ids) < 5
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, count(*) basket_count
FROM subsets WHERE len(ids) >= 3 GROUP BY ids HAVING count(*) >= 3
