SELECT
    grouping(patient_plan_type, metal_tier, pharmacy_type)::int AS subtotal_level,
    patient_plan_type,
    metal_tier,
    pharmacy_type,
    count(*) AS quote_cnt,
    count(*) FILTER (price_quote >= 100) AS high_cost_cnt,
    count(DISTINCT transaction_id) AS txn_cnt,
    avg(price_quote) AS avg_price_quote
FROM (SELECT DISTINCT * FROM fact_price_quote) q
LEFT JOIN (
    SELECT * FROM dim_plan QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY plan_sk DESC) = 1
) p USING (plan_id)
GROUP BY CUBE (patient_plan_type, metal_tier, pharmacy_type)
HAVING count(*) > 0
