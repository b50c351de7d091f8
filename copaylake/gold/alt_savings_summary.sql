SELECT
    patient_plan_type,
    alt_drug_type,
    avg(requested_price) AS avg_requested_price,
    avg(alt_price_quote) AS avg_alt_price,
    avg(potential_savings) AS avg_potential_savings,
    count(*) FILTER (potential_savings > 0) AS positive_savings_cases,
    count(DISTINCT transaction_id) AS txn_cnt
FROM $alt_savings_detail
GROUP BY ALL
