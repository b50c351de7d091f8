SELECT
    to_timestamp(floor(epoch(response_timestamp_utc) / 3600) * 3600) AS window_start,
    patient_plan_type,
    count(*) AS quote_cnt,
    count(*) FILTER (price_quote >= 100) AS high_cost_cnt,
    count(*) FILTER (prior_auth_required = 'Y') AS pa_required_cnt,
    count(*) FILTER (step_therapy_flag = 'Y') AS step_therapy_cnt,
    avg(price_quote) AS avg_price_quote
FROM (SELECT DISTINCT * FROM fact_price_quote)
WHERE response_timestamp_utc IS NOT NULL
GROUP BY ALL
