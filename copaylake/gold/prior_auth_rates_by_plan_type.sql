SELECT
    patient_plan_type,
    count(*) FILTER (prior_auth_required = 'Y') AS pa_required_cnt,
    count(DISTINCT transaction_id) AS txn_cnt
FROM $silver_price_quote
GROUP BY ALL
