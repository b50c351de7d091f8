SELECT
    'fact_price_quote_silver' AS table_name, 20 AS column_cnt, count(*) AS row_cnt,
    count(DISTINCT transaction_id) AS txn_cnt, coalesce(round(sum(price_quote), 2), 0) AS price_total
FROM $silver_price_quote
UNION ALL
SELECT
    'fact_covered_alternative_silver', 13, count(*),
    count(DISTINCT transaction_id), coalesce(round(sum(alt_price_quote), 2), 0)
FROM $silver_covered_alternative
