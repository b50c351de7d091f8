SELECT patient_plan_type, avg(price_quote) AS avg_price_quote
FROM $member_price_silver
WHERE patient_plan_type IS NOT NULL
GROUP BY ALL
