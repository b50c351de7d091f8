SELECT
    f.plan_id,
    f.patient_plan_type,
    count(DISTINCT f.transaction_id) AS total_txn,
    count(*) FILTER (f.is_cheaper_generic_switch) AS generic_switches,
    generic_switches / nullif(total_txn, 0) AS generic_switch_rate
FROM $generic_switch_flags f
LEFT JOIN dim_member m ON m.plan_id = f.plan_id
WHERE f.plan_id IS NOT NULL AND f.patient_plan_type IS NOT NULL
GROUP BY f.plan_id, f.patient_plan_type
