WITH
asked AS (
    SELECT channel, transaction_id, min(ts_request_utc) AS asked
    FROM $silver_benefit_request
    WHERE transaction_id IS NOT NULL AND is_test IS DISTINCT FROM 'Y'
    GROUP BY ALL
),
answered AS (SELECT transaction_id, min(response_timestamp_utc) AS answered FROM fact_price_quote GROUP BY ALL),
followed AS (
    SELECT
        channel,
        (epoch_us(answered) - epoch_us(asked)) / 1e6 AS wait,
        transaction_id IN (SELECT transaction_id FROM fact_price_quote) AS quoted,
        transaction_id IN (SELECT transaction_id FROM fact_covered_alternative) AS offered,
        transaction_id IN (SELECT transaction_id FROM pa_request) AS has_case,
        transaction_id IN (SELECT transaction_id FROM pa_request WHERE decision_status = 'APPROVED') AS approved
    FROM asked LEFT JOIN answered USING (transaction_id)
)
SELECT
    channel,
    count(*) AS txn_cnt,
    count(*) FILTER (quoted) AS quoted_cnt,
    count(*) FILTER (offered) AS offered_cnt,
    count(*) FILTER (has_case) AS pa_cnt,
    count(*) FILTER (approved) AS approved_cnt,
    quantile_cont(wait, 0.5) FILTER (wait >= 0) AS median_wait_s,
    quantile_cont(wait, 0.95) FILTER (wait >= 0) AS p95_wait_s
FROM followed
GROUP BY ALL
