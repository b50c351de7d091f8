WITH
quotes AS (SELECT DISTINCT *, (response_timestamp_utc AT TIME ZONE 'UTC')::date AS day FROM fact_price_quote),
horizon AS (
    SELECT DISTINCT patient_plan_type, DATE '2026-03-01' + unnest(range(28))::int AS forecast_date
    FROM quotes
    WHERE patient_plan_type IS NOT NULL AND day < '2026-03-01'
)
SELECT h.*, count(q.day) AS actual_cnt
FROM horizon h LEFT JOIN quotes q ON q.patient_plan_type = h.patient_plan_type AND q.day = h.forecast_date
GROUP BY ALL
