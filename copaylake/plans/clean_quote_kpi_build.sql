WITH checked AS (
    SELECT *, coalesce(
        trim(transaction_id, ' ') <> '' AND response_timestamp_utc IS NOT NULL AND price_quote >= 0
        AND prior_auth_required IN ('Y', 'N') AND step_therapy_flag IN ('Y', 'N')
        AND plan_id IN (SELECT plan_id FROM dim_plan) AND drug_ndc IN (SELECT ndc FROM dim_drug),
        false
    ) AS is_good
    FROM $silver_quote_normalized
), judged AS (
    SELECT
        *,
        is_good AND row_number() OVER (
            PARTITION BY transaction_id, is_good
            ORDER BY response_timestamp_utc DESC NULLS LAST, patient_plan_type DESC NULLS LAST,
                plan_id DESC NULLS LAST, drug_ndc DESC NULLS LAST, pharmacy_type DESC NULLS LAST,
                requested_dosage DESC NULLS LAST, requested_quantity DESC NULLS LAST, price_quote DESC NULLS LAST,
                prior_auth_required DESC NULLS LAST, step_therapy_flag DESC NULLS LAST,
                deductible_remaining DESC NULLS LAST, oop_remaining DESC NULLS LAST
        ) = 1 AS is_kept,
        EXISTS (
            FROM fact_covered_alternative a
            WHERE a.transaction_id = checked.transaction_id AND lower(trim(alt_drug_type, ' ')) = 'generic'
                AND alt_price_quote >= 0 AND alt_price_quote < price_quote
        ) AS can_switch
    FROM checked
)
SELECT
    patient_plan_type,
    count(*) AS input_cnt,
    count(*) FILTER (NOT is_good) AS quarantined_cnt,
    count(*) FILTER (is_good AND NOT is_kept) AS superseded_cnt,
    count(*) FILTER (is_kept) AS kept_cnt,
    avg(price_quote) FILTER (is_kept) AS avg_price_quote,
    avg((price_quote >= 100)::int) FILTER (is_kept) AS high_cost_rate,
    avg((prior_auth_required = 'Y')::int) FILTER (is_kept) AS pa_rate,
    avg((step_therapy_flag = 'Y')::int) FILTER (is_kept) AS step_therapy_rate,
    avg(can_switch::int) FILTER (is_kept) AS generic_switch_rate
FROM judged
GROUP BY ALL
