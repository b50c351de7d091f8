SELECT *
FROM fact_price_quote
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY response_timestamp_utc DESC NULLS LAST, patient_plan_type DESC NULLS LAST,
        plan_id DESC NULLS LAST, drug_ndc DESC NULLS LAST, pharmacy_type DESC NULLS LAST,
        requested_dosage DESC NULLS LAST, requested_quantity DESC NULLS LAST, price_quote DESC NULLS LAST,
        prior_auth_required DESC NULLS LAST, step_therapy_flag DESC NULLS LAST,
        deductible_remaining DESC NULLS LAST, oop_remaining DESC NULLS LAST
) = 1
