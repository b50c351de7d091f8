SELECT
    q.transaction_id, q.price_quote, q.plan_id, q.patient_plan_type, a.alt_price_quote, a.alt_drug_type,
    coalesce(lower(a.alt_drug_type) = 'generic', false) AS is_generic_alt,
    coalesce(is_generic_alt AND a.alt_price_quote < q.price_quote, false) AS is_cheaper_generic_switch
FROM fact_price_quote q
LEFT JOIN fact_covered_alternative a ON a.transaction_id = q.transaction_id
