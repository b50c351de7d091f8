SELECT
    ndc, year(fill_date_utc AT TIME ZONE 'UTC')::int AS fill_year, plan_type, pharmacy_type,
    count(DISTINCT person_sk) < 11 AS suppressed,
    if(suppressed, NULL, count(*)) AS claim_cnt,
    if(suppressed, NULL, count(DISTINCT person_sk)) AS person_cnt,
    if(suppressed, NULL, quantile_cont(member_oop_amount * 30 / days_supply, 0.5)) AS median_price,
    if(suppressed, NULL, quantile_cont(member_oop_amount * 30 / days_supply, 0.9)) AS p90_price
FROM $standing_claims
JOIN $member_identity_resolution USING (member_sk)
LEFT JOIN dim_plan USING (plan_sk)
LEFT JOIN dim_pharmacy USING (pharmacy_sk)
WHERE ndc IS NOT NULL AND fill_date_utc IS NOT NULL AND member_oop_amount >= 0 AND days_supply BETWEEN 1 AND 365
GROUP BY ndc, fill_year, plan_type, pharmacy_type
