SELECT DISTINCT *
FROM fact_claim
WHERE claim_status = 'PAID' AND claim_id NOT IN (SELECT claim_id FROM fact_claim WHERE reversal_flag = 'Y')
