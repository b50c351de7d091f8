SELECT
    patient_plan_type,
    count(*) FILTER (step_therapy_flag = 'Y') AS step_therapy_cnt,
    count(DISTINCT transaction_id) AS txn_cnt
FROM $silver_price_quote
GROUP BY ALL
