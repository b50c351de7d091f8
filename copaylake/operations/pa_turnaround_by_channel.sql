WITH cases AS (
    SELECT
        *,
        (epoch_us(decision_timestamp_utc) - epoch_us(request_timestamp_utc)) / 3600e6 AS hours,
        pa_request_id IN (SELECT pa_request_id FROM pa_request WHERE appeal_flag = 'Y') AS appealed
    FROM $case_states
)
SELECT
    request_channel,
    count(*) AS case_cnt,
    count(*) FILTER (decision_status = 'APPROVED') AS approved_cnt,
    count(*) FILTER (decision_status = 'DENIED') AS denied_cnt,
    count(*) FILTER (decision_status = 'PENDING') AS pending_cnt,
    count(*) FILTER (appealed) AS appealed_cnt,
    quantile_cont(hours, 0.5) FILTER (hours >= 0) AS median_hours,
    quantile_cont(hours, 0.9) FILTER (hours >= 0) AS p90_hours
FROM cases
GROUP BY ALL
