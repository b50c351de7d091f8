WITH standard AS (
    SELECT quote AS sent, * REPLACE (
        coalesce(
            list_filter(
                ['Commercial', 'DoD', 'Senior', 'Public', 'Discount'],
                lambda label: lower(label) = lower(trim(patient_plan_type, ' '))
            )[1],
            nullif(trim(patient_plan_type, ' '), '')
        ) AS patient_plan_type,
        nullif(upper(trim(plan_id, ' ')), '') AS plan_id,
        CASE
            WHEN regexp_full_match(code, '\d{11}') THEN code[:5] || '-' || code[6:9] || '-' || code[10:]
            WHEN regexp_full_match(code, '\d{4}-\d{4}-\d{2}') THEN '0' || code
            WHEN regexp_full_match(code, '\d{5}-\d{3}-\d{2}') THEN code[:6] || '0' || code[7:]
            WHEN regexp_full_match(code, '\d{5}-\d{4}-\d') THEN code[:11] || '0' || code[12:]
            ELSE nullif(code, '')
        END AS drug_ndc,
        nullif(lower(trim(pharmacy_type, ' ')), '') AS pharmacy_type,
        nullif(upper(trim(prior_auth_required, ' ')), '') AS prior_auth_required,
        nullif(upper(trim(step_therapy_flag, ' ')), '') AS step_therapy_flag
    )
    FROM (SELECT *, trim(drug_ndc, ' ') AS code FROM fact_price_quote) AS quote
)
SELECT * EXCLUDE (sent, code), list_filter([
    if(patient_plan_type IS DISTINCT FROM sent.patient_plan_type, 'patient_plan_type', NULL),
    if(plan_id IS DISTINCT FROM sent.plan_id, 'plan_id', NULL),
    if(drug_ndc IS DISTINCT FROM sent.drug_ndc, 'drug_ndc', NULL),
    if(pharmacy_type IS DISTINCT FROM sent.pharmacy_type, 'pharmacy_type', NULL),
    if(prior_auth_required IS DISTINCT FROM sent.prior_auth_required, 'prior_auth_required', NULL),
    if(step_therapy_flag IS DISTINCT FROM sent.step_therapy_flag, 'step_therapy_flag', NULL)
], lambda name: name IS NOT NULL) AS repairs
FROM standard
