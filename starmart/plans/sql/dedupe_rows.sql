SELECT min(row_no) AS row_no, kept[1]::BIGINT AS transaction_id, kept[2] AS sale_date,
    kept[3]::BIGINT AS customer_id, kept[4]::BIGINT AS product_id, kept[5]::BIGINT AS store_id,
    kept[6]::BIGINT AS campaign_id, kept[7] AS sale_amount, count(*) AS copies
FROM (SELECT row_no, [$TEXT FOR cell IN cells] AS kept FROM raw_rows WHERE table_name = 'raw_sales')
GROUP BY kept
