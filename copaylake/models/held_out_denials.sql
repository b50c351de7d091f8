SELECT pa_request_id, bool_or(decision_status = 'DENIED' AND decision_no = 1) AS was_denied
FROM (
    SELECT *, rank() OVER (PARTITION BY pa_request_id ORDER BY decision_timestamp_utc) AS decision_no
    FROM pa_request
    WHERE decision_status IN ('APPROVED', 'DENIED')
        AND request_timestamp_utc IS NOT NULL AND decision_timestamp_utc IS NOT NULL
)
GROUP BY pa_request_id
HAVING min(request_timestamp_utc) >= '2026-01-01 00:00:00+00'
