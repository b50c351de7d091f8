WITH checked AS (
    SELECT transaction_id, plan_id, drug_ndc, price_quote, response_timestamp_utc, list_filter([
        if(trim(transaction_id, ' ') <> '', NULL, 'no_transaction'),
        if(response_timestamp_utc IS NOT NULL, NULL, 'no_time'),
        if(price_quote >= 0, NULL, 'bad_price'),
        if(prior_auth_required IN ('Y', 'N') AND step_therapy_flag IN ('Y', 'N'), NULL, 'bad_flag'),
        if(plan_id IN (SELECT plan_id FROM dim_plan), NULL, 'unknown_plan'),
        if(drug_ndc IN (SELECT ndc FROM dim_drug), NULL, 'unknown_drug')
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM fact_price_quote
)
SELECT * FROM checked WHERE len(reasons) > 0
