SELECT
    to_timestamp((floor(epoch(event_timestamp_utc) / 300) - back) * 300) AS window_start,
    source_system,
    count(*) AS event_cnt,
    count(*) FILTER (success_flag = 'N') AS failed_cnt
FROM (SELECT DISTINCT *, unnest([0, 1, 2]) AS back FROM audit_event)
WHERE event_timestamp_utc IS NOT NULL
GROUP BY window_start, source_system
HAVING failed_cnt >= 3 AND failed_cnt > event_cnt / 2
