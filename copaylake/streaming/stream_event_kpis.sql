SELECT *, event_date + 3 <= max(event_date) OVER () AS is_closed
FROM (
    SELECT
        (event_timestamp_utc AT TIME ZONE 'UTC')::date AS event_date,
        event_type,
        count(*) AS event_cnt,
        count(*) FILTER (success_flag = 'N') AS failed_cnt,
        avg(latency_ms) FILTER (latency_ms >= 0) AS avg_latency_ms
    FROM (SELECT DISTINCT * FROM audit_event WHERE event_timestamp_utc IS NOT NULL)
    GROUP BY ALL
)
