SELECT
    patient_plan_type,
    count(DISTINCT transaction_id) AS txn_cnt,
    count(DISTINCT transaction_id) FILTER (prior_auth_required = 'Y') / txn_cnt AS pa_rate,
    count(DISTINCT transaction_id) FILTER (step_therapy_flag = 'Y') / txn_cnt AS step_therapy_rate,
    count(DISTINCT transaction_id) FILTER ('Y' IN (prior_auth_required, step_therapy_flag)) / txn_cnt AS restricted_rate
FROM fact_price_quote
WHERE transaction_id IS NOT NULL
GROUP BY patient_plan_type
