SELECT plan_id, patient_plan_type, avg(price_quote) AS avg_price_quote
FROM fact_price_quote
WHERE plan_id IS NOT NULL AND patient_plan_type IS NOT NULL
GROUP BY ALL
