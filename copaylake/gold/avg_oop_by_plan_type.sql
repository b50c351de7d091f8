SELECT
    patient_plan_type,
    avg(price_quote) AS avg_price_quote,
    count(*) FILTER (price_quote >= 100) AS high_cost_txn_cnt,
    count(DISTINCT transaction_id) AS txn_cnt
FROM $silver_price_quote
GROUP BY ALL
