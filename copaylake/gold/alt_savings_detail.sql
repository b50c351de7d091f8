SELECT
    q.transaction_id, q.patient_plan_type, q.plan_id, q.ndc AS requested_ndc, q.price_quote AS requested_price,
    a.alt_drug_ndc, a.alt_drug_name, a.alt_drug_type, a.alt_price_quote,
    q.price_quote - a.alt_price_quote AS potential_savings
FROM $silver_price_quote q
JOIN fact_covered_alternative a ON a.transaction_id = q.transaction_id
