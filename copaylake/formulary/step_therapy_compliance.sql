WITH ledger AS (
    SELECT *
    FROM $standing_claims
    QUALIFY row_number() OVER (
        PARTITION BY claim_id
        ORDER BY fill_date_utc DESC NULLS LAST, member_sk DESC NULLS LAST, plan_sk DESC NULLS LAST,
            pharmacy_sk DESC NULLS LAST, ndc DESC NULLS LAST, quantity DESC NULLS LAST, days_supply DESC NULLS LAST,
            paid_amount DESC NULLS LAST, member_oop_amount DESC NULLS LAST, reversal_flag DESC NULLS LAST,
            is_mail_order DESC NULLS LAST
    ) = 1
), fills AS (
    SELECT
        claim_id, member_sk, plan_sk, plan_id, ndc, drug_class, is_generic,
        (fill_date_utc AT TIME ZONE 'UTC')::date AS fill_date
    FROM ledger LEFT JOIN dim_plan USING (plan_sk) LEFT JOIN $current_drugs USING (ndc)
    WHERE member_sk IS NOT NULL AND ndc IS NOT NULL AND fill_date_utc IS NOT NULL
), restricted AS (
    SELECT
        *,
        (
            SELECT max(h.fill_date) FROM fills h
            WHERE h.member_sk = f.member_sk AND f.fill_date - h.fill_date BETWEEN 1 AND 180
                AND h.ndc <> f.ndc AND h.drug_class = f.drug_class AND h.is_generic = 'Y'
        ) AS last_step_date
    FROM fills f
    WHERE EXISTS (
        FROM formulary_rule r
        WHERE r.plan_id = f.plan_id AND r.ndc = f.ndc AND rule_type = 'STEP_THERAPY' AND is_active = 'Y'
            AND fill_date BETWEEN effective_start_date AND coalesce(effective_end_date, DATE '9999-12-31')
    )
)
SELECT
    claim_id, member_sk, plan_id, ndc, fill_date, last_step_date,
    CASE
        WHEN last_step_date IS NOT NULL THEN 'step_met'
        WHEN EXISTS (
            FROM pa_request p
            WHERE p.member_sk = f.member_sk AND p.plan_sk = f.plan_sk AND p.ndc = f.ndc
                AND decision_status = 'APPROVED' AND (decision_timestamp_utc AT TIME ZONE 'UTC')::date <= fill_date
        ) THEN 'approved'
        WHEN EXISTS (
            FROM fills h
            WHERE h.member_sk = f.member_sk AND h.ndc = f.ndc AND f.fill_date - h.fill_date BETWEEN 1 AND 180
        ) THEN 'continuing'
        ELSE 'unmet'
    END AS verdict
FROM restricted f
