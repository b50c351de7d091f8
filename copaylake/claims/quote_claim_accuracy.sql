WITH
claims AS (
    SELECT *, row_number() OVER () AS claim_row, (fill_date_utc AT TIME ZONE 'UTC')::date AS fill_day
    FROM $standing_claims
),
quotes AS (
    SELECT q.*, r.member_sk, (response_timestamp_utc AT TIME ZONE 'UTC')::date AS quote_day
    FROM fact_price_quote q JOIN fact_benefit_request r USING (transaction_id)
    WHERE price_quote IS NOT NULL
)
SELECT
    claim_id, member_oop_amount, transaction_id, price_quote, (fill_day - quote_day)::int AS days_to_fill,
    round(member_oop_amount - price_quote, 2) AS price_gap
FROM claims c
LEFT JOIN quotes q ON q.member_sk = c.member_sk AND q.drug_ndc = c.ndc AND fill_day - quote_day BETWEEN 0 AND 30
QUALIFY row_number() OVER (
    PARTITION BY claim_row ORDER BY response_timestamp_utc DESC, transaction_id DESC, price_quote DESC
) = 1
