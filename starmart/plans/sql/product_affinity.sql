WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (
        SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, store_id, sale_date) AS basket,
            product_id
        FROM sales
        WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND sale_date IS NOT NULL
          AND product_id IS NOT NULL
    )
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
    a.baskets AS baskets_a, b.baskets AS baskets_b, count(*) / a.baskets AS confidence_a_to_b,
    count(*) / b.baskets AS confidence_b_to_a,
    count(*) * (SELECT max(basket) FROM members) / (a.baskets * b.baskets) AS lift
FROM members a JOIN members b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets HAVING count(*) >= 3
