WITH
asked AS (
    SELECT DISTINCT q.*, r.member_sk
    FROM $current_quotes q JOIN fact_benefit_request r USING (transaction_id)
    WHERE r.member_sk IS NOT NULL AND r.is_test IS DISTINCT FROM 'Y' AND response_timestamp_utc IS NOT NULL
),
drugs (transaction_id, ndc) AS (
    SELECT transaction_id, drug_ndc FROM asked
    UNION
    SELECT transaction_id, alt_drug_ndc FROM fact_covered_alternative
),
filled AS (
    SELECT transaction_id
    FROM asked JOIN drugs USING (transaction_id) JOIN $standing_claims USING (member_sk, ndc)
    WHERE (fill_date_utc AT TIME ZONE 'UTC')::date - (response_timestamp_utc AT TIME ZONE 'UTC')::date
        BETWEEN 0 AND 30
)
SELECT
    coalesce(price_quote >= 100, false) AS high_cost,
    coalesce(prior_auth_required = 'Y', false) AS pa_required,
    count(DISTINCT transaction_id) AS txn_cnt,
    count(DISTINCT transaction_id) FILTER (NOT was_filled) AS abandoned_cnt,
    abandoned_cnt / txn_cnt AS abandoned_rate
FROM (SELECT *, transaction_id IN (FROM filled) AS was_filled FROM asked)
GROUP BY high_cost, pa_required
