SELECT
    *,
    (fill_date_utc AT TIME ZONE 'UTC')::date AS fill_date,
    claim_id IN (SELECT claim_id FROM fact_claim WHERE reversal_flag = 'Y') AS was_reversed
FROM (SELECT DISTINCT * FROM fact_claim WHERE claim_status = 'PAID')
QUALIFY count(*) OVER (PARTITION BY claim_id) = 1
