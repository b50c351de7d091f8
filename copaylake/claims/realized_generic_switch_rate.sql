WITH offers AS (
    SELECT DISTINCT
        transaction_id, patient_plan_type, r.member_sk, alt_drug_ndc,
        (response_timestamp_utc AT TIME ZONE 'UTC')::date AS quote_day
    FROM $current_quotes
    JOIN fact_benefit_request r USING (transaction_id)
    JOIN fact_covered_alternative USING (transaction_id)
    WHERE response_timestamp_utc IS NOT NULL AND r.member_sk IS NOT NULL
        AND lower(alt_drug_type) = 'generic' AND alt_price_quote < price_quote AND alt_drug_ndc <> drug_ndc
)
SELECT
    patient_plan_type,
    count(DISTINCT transaction_id) AS opportunity_cnt,
    count(DISTINCT transaction_id) FILTER (claim_id IS NOT NULL) AS realized_cnt,
    realized_cnt / opportunity_cnt AS realized_rate
FROM offers o
LEFT JOIN $standing_claims c
    ON c.member_sk = o.member_sk AND c.ndc = o.alt_drug_ndc
    AND (fill_date_utc AT TIME ZONE 'UTC')::date - quote_day BETWEEN 0 AND 30
GROUP BY patient_plan_type
