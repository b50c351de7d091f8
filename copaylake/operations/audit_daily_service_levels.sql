WITH days AS (
    SELECT
        (event_timestamp_utc AT TIME ZONE 'UTC')::date AS event_date,
        source_system,
        count(*) AS event_cnt,
        count(*) FILTER (retry_count > 0) AS retried_cnt,
        count(*) FILTER (success_flag = 'Y') / nullif(count(*) FILTER (success_flag IN ('Y', 'N')), 0)
            AS success_rate,
        list(latency_ms ORDER BY latency_ms) FILTER (latency_ms >= 0) AS latencies
    FROM (SELECT DISTINCT * FROM audit_event)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (latencies),
    latencies[(len(latencies) + 1) // 2] AS p50_latency_ms,
    latencies[(19 * len(latencies) + 19) // 20] AS p95_latency_ms
FROM days
