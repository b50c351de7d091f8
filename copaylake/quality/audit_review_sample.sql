SELECT
    patient_plan_type,
    (row_number() OVER (PARTITION BY patient_plan_type ORDER BY sha256(transaction_id)))::int AS draw_no,
    transaction_id,
    count(*) OVER (PARTITION BY patient_plan_type) AS population_cnt
FROM (SELECT DISTINCT patient_plan_type, transaction_id FROM fact_price_quote WHERE transaction_id IS NOT NULL)
QUALIFY draw_no <= 100
