SELECT
    q.transaction_id, q.patient_plan_type,
    if(q.patient_plan_type = 'Commercial', 'Y', 'N') AS is_commercial,
    if(q.patient_plan_type = 'DoD', 'Y', 'N') AS is_dod,
    q.plan_id, p.metal_tier, q.drug_ndc AS ndc, d.drug_class, d.therapeutic_area, d.is_generic,
    q.pharmacy_type, q.requested_dosage, q.requested_quantity, q.price_quote, q.prior_auth_required,
    q.step_therapy_flag, q.deductible_remaining, q.oop_remaining,
    if(q.price_quote >= 100, 'Y', 'N') AS high_cost_flag,
    q.response_timestamp_utc
FROM fact_price_quote q
LEFT JOIN dim_plan p ON p.plan_id = q.plan_id
LEFT JOIN dim_drug d ON d.ndc = q.drug_ndc
