SELECT
    plan_id,
    patient_plan_type,
    count(DISTINCT transaction_id) AS total_txn,
    count(DISTINCT transaction_id) FILTER (is_cheaper_generic_switch) AS switch_txn,
    switch_txn / nullif(total_txn, 0) AS generic_switch_rate
FROM $generic_switch_flags
WHERE plan_id IS NOT NULL AND patient_plan_type IS NOT NULL
GROUP BY plan_id, patient_plan_type
