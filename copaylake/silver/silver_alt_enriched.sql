SELECT
    a.*, q.patient_plan_type, q.plan_id, q.metal_tier, q.ndc AS requested_ndc, q.drug_class,
    q.price_quote AS requested_price, q.response_timestamp_utc
FROM fact_covered_alternative a
LEFT JOIN $silver_price_quote q ON q.transaction_id = a.transaction_id
