WITH checked AS (
    SELECT
        q.*,
        q.prior_auth_required IS NOT DISTINCT FROM 'Y' AS has_pa,
        q.step_therapy_flag IS NOT DISTINCT FROM 'Y' AS has_step,
        count(*) FILTER (r.rule_type = 'PA') > 0 AS needs_pa,
        count(*) FILTER (r.rule_type = 'STEP_THERAPY') > 0 AS needs_step,
        count(*) FILTER (r.rule_type = 'QUANTITY_LIMIT' AND q.requested_quantity > r.max_quantity) > 0 AS is_over
    FROM fact_price_quote q
    LEFT JOIN formulary_rule r
        ON r.is_active = 'Y' AND r.plan_id = q.plan_id AND r.ndc = q.drug_ndc
        AND (q.response_timestamp_utc AT TIME ZONE 'UTC')::date
            BETWEEN r.effective_start_date AND coalesce(r.effective_end_date, DATE '9999-12-31')
    WHERE q.plan_id IS NOT NULL AND q.drug_ndc IS NOT NULL AND q.response_timestamp_utc IS NOT NULL
    GROUP BY ALL
)
SELECT
    plan_id,
    count(*) AS quote_cnt,
    count(*) FILTER (needs_pa AND NOT has_pa) AS pa_missing_cnt,
    count(*) FILTER (has_pa AND NOT needs_pa) AS pa_unfounded_cnt,
    count(*) FILTER (needs_step AND NOT has_step) AS step_missing_cnt,
    count(*) FILTER (has_step AND NOT needs_step) AS step_unfounded_cnt,
    count(*) FILTER (is_over) AS over_limit_cnt
FROM checked
GROUP BY ALL
