SELECT
    (response_timestamp_utc AT TIME ZONE 'UTC')::date AS quote_date,
    patient_plan_type,
    count(*) AS pair_cnt,
    count(*) FILTER (alt_price_quote < price_quote) AS positive_savings_cases,
    coalesce(round(sum(price_quote - alt_price_quote) FILTER (alt_price_quote < price_quote), 2), 0)
        AS positive_savings_total
FROM (SELECT DISTINCT * FROM fact_price_quote)
JOIN (SELECT DISTINCT * FROM fact_covered_alternative) USING (transaction_id)
WHERE response_timestamp_utc IS NOT NULL
GROUP BY ALL
