SELECT
    q.transaction_id, q.plan_id, q.drug_ndc, q.response_timestamp_utc, q.price_quote,
    r.rule_id, r.rule_type, r.tier, r.max_quantity, r.preferred_flag
FROM fact_price_quote q
LEFT JOIN (SELECT DISTINCT * FROM formulary_rule WHERE is_active = 'Y') r
    ON r.plan_id = q.plan_id AND r.ndc = q.drug_ndc
    AND (q.response_timestamp_utc AT TIME ZONE 'UTC')::date
        BETWEEN r.effective_start_date AND coalesce(r.effective_end_date, DATE '9999-12-31')
