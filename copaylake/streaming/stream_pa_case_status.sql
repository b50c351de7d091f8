WITH history AS (
    SELECT
        pa_request_id,
        min(decision_timestamp_utc) AS first_decision_ts,
        count(*) FILTER (decision_status = 'DENIED') > 0 AS ever_denied
    FROM pa_request
    GROUP BY ALL
)
SELECT
    pa_request_id, transaction_id, request_timestamp_utc, decision_status, decision_timestamp_utc,
    first_decision_ts, ever_denied
FROM $case_states JOIN history USING (pa_request_id)
