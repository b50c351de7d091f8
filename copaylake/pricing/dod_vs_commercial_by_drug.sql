SELECT
    drug_ndc,
    requested_quantity,
    count(*) FILTER (patient_plan_type = 'DoD') AS dod_cnt,
    count(*) FILTER (patient_plan_type = 'Commercial') AS commercial_cnt,
    avg(price_quote) FILTER (patient_plan_type = 'DoD') AS dod_avg_price,
    avg(price_quote) FILTER (patient_plan_type = 'Commercial') AS commercial_avg_price,
    dod_avg_price / nullif(commercial_avg_price, 0) AS price_ratio
FROM (SELECT DISTINCT * FROM fact_price_quote)
WHERE drug_ndc IS NOT NULL AND requested_quantity > 0 AND price_quote >= 0
GROUP BY drug_ndc, requested_quantity
HAVING dod_cnt > 0 AND commercial_cnt > 0
