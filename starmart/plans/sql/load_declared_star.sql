SELECT o_orderkey, o_custkey, o_totalprice, c_name, c_mktsegment, n_name
FROM orders
LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN nation ON c_nationkey = n_nationkey
WHERE (o_custkey IS NULL OR c_custkey IS NOT NULL)
  AND (c_nationkey IS NULL OR n_nationkey IS NOT NULL)
