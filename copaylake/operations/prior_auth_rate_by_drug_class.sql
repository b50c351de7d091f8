SELECT
    patient_plan_type,
    drug_class,
    count(DISTINCT transaction_id) AS txn_cnt,
    count(DISTINCT transaction_id) FILTER (prior_auth_required = 'Y') AS pa_txn_cnt,
    pa_txn_cnt / nullif(txn_cnt, 0) AS pa_rate
FROM fact_price_quote LEFT JOIN $current_drugs ON ndc = drug_ndc
GROUP BY patient_plan_type, drug_class
