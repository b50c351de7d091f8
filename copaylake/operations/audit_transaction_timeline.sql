SELECT
    audit_event_id,
    transaction_id,
    event_type,
    row_number() OVER in_order AS step_no,
    lag(event_type) OVER in_order AS previous_event_type,
    (epoch_us(event_timestamp_utc) - epoch_us(lag(event_timestamp_utc) OVER in_order)) // 1000 AS gap_ms,
    count(*) FILTER (success_flag = 'N') OVER in_order AS failures_so_far
FROM (SELECT DISTINCT * FROM audit_event)
WHERE transaction_id IS NOT NULL AND event_timestamp_utc IS NOT NULL
WINDOW in_order AS (PARTITION BY transaction_id ORDER BY event_timestamp_utc, audit_event_id)
